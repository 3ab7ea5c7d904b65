-- The 12 artists of area 13 with the longest year span, NULL spans last.
WITH a AS (
  SELECT artist_id, NULLIF(artist_name, '\N') AS artist_name, NULLIF(begin_year, '\N') AS begin_date,
         NULLIF(end_year, '\N') AS end_date, CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS area_id,
         CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END - CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END AS span
  FROM artist_dump)
SELECT a.artist_id AS id, a.artist_name AS name, a.begin_date, a.end_date, r.area_name AS place
FROM a JOIN (SELECT area_id, NULLIF(area_name, '\N') AS area_name FROM area_dump) r ON r.area_id = a.area_id
WHERE a.area_id = 13
ORDER BY a.span DESC NULLS LAST, a.artist_id
LIMIT 12
