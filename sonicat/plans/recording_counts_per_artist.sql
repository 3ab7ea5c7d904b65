-- Exact recording rows per parsed artist id, with the total of rows that have an artist.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id
  FROM recording_dump)
SELECT artist_id, COUNT(*) AS c, (SELECT COUNT(artist_id) FROM r) AS n FROM r WHERE artist_id IS NOT NULL GROUP BY artist_id
