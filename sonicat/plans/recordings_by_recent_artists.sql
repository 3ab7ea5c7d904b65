-- The first 12 recordings by id of artists who began after 2000.
WITH a AS (
  SELECT artist_id AS art_id, NULLIF(artist_name, '\N') AS name, NULLIF(begin_year, '\N') AS begin_date,
         CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END AS begin_year
  FROM artist_dump),
r AS (SELECT rec_id AS id, NULLIF(rec_name, '\N') AS recording, CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id FROM recording_dump)
SELECT a.art_id, a.name, a.begin_date, r.recording, r.id
FROM a JOIN r ON r.artist_id = a.art_id
WHERE a.begin_year > 2000
ORDER BY r.id, r.recording NULLS FIRST, a.art_id
LIMIT 12
