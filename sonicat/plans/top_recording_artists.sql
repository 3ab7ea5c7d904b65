-- Recording rows per artist, placeholder artists 1 and 2 excluded, top 10.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id
  FROM recording_dump),
c AS (SELECT artist_id, COUNT(*) AS num_recs FROM r WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT NULLIF(a.artist_name, '\N') AS artist_name, c.num_recs
FROM c JOIN artist_dump a ON a.artist_id = c.artist_id
WHERE c.artist_id != 1 AND c.artist_id != 2
ORDER BY c.num_recs DESC, c.artist_id
LIMIT 10
