-- Artists of the areas named like area 38, of gender 2, with the gender name.
WITH a AS (
  SELECT artist_id, NULLIF(artist_name, '\N') AS artist_name, CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS area_id, CASE WHEN regexp_full_match(gender, '-?[0-9]+') THEN TRY_CAST(gender AS BIGINT) END AS gender
  FROM artist_dump),
g AS (SELECT DISTINCT code_id, NULLIF(code_name, '\N') AS code_name FROM code_dump WHERE code_table = 'gender')
SELECT a.artist_id, a.artist_name, a.gender AS gender_id, g.code_name AS gender_type
FROM a LEFT JOIN g ON a.gender = g.code_id
WHERE a.gender = 2 AND g.code_id IS NOT NULL
  AND a.area_id IN (SELECT area_id FROM area_dump
                    WHERE area_name = (SELECT area_name FROM area_dump WHERE area_id = 38))
