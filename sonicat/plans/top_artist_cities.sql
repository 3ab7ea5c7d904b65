-- Artists counted per begin city name (area type 3), top 10 by count then name.
WITH a AS (SELECT CASE WHEN regexp_full_match(begin_area_id, '-?[0-9]+') THEN TRY_CAST(begin_area_id AS BIGINT) END AS begin_area_id FROM artist_dump),
r AS (SELECT area_id, NULLIF(area_name, '\N') AS area_name, CASE WHEN regexp_full_match(area_type, '-?[0-9]+') THEN TRY_CAST(area_type AS BIGINT) END AS area_type FROM area_dump)
SELECT r.area_name AS StartCity, COUNT(*) AS NumArtists
FROM a JOIN r ON a.begin_area_id = r.area_id
WHERE r.area_type = 3
GROUP BY r.area_name
ORDER BY NumArtists DESC, StartCity
LIMIT 10
