-- Recordings of area-38 artists longer than twice the mean length of all recordings.
WITH r AS (SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id, CASE WHEN regexp_full_match(length, '-?[0-9]+') THEN TRY_CAST(length AS BIGINT) END AS length FROM recording_dump),
a AS (SELECT artist_id, NULLIF(artist_name, '\N') AS artist_name, CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS area_id FROM artist_dump)
SELECT a.artist_name, r.length
FROM a JOIN r ON r.artist_id = a.artist_id
WHERE a.area_id = 38 AND r.length > 2 * (SELECT AVG(length) FROM r)
