-- Artists per gender name, plus a 'nulls' row for artists with no gender.
WITH a AS (SELECT CASE WHEN regexp_full_match(gender, '-?[0-9]+') THEN TRY_CAST(gender AS BIGINT) END AS gender FROM artist_dump),
g AS (SELECT DISTINCT code_id, NULLIF(code_name, '\N') AS code_name FROM code_dump WHERE code_table = 'gender')
SELECT COUNT(*) AS Counts, g.code_name AS Type FROM a JOIN g ON a.gender = g.code_id GROUP BY g.code_id, g.code_name
UNION ALL
SELECT COUNT(*) AS Counts, 'nulls' AS Type FROM a WHERE a.gender IS NULL
