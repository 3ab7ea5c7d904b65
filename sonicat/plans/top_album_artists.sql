-- Album release groups (type 1) per artist, placeholder artists 1 and 2 excluded, top 10.
WITH g AS (SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id, CASE WHEN regexp_full_match(rel_gr_type, '-?[0-9]+') THEN TRY_CAST(rel_gr_type AS BIGINT) END AS rel_gr_type FROM release_group_dump),
c AS (SELECT artist_id, COUNT(*) AS num_albums FROM g WHERE rel_gr_type = 1 AND artist_id IS NOT NULL GROUP BY artist_id)
SELECT NULLIF(a.artist_name, '\N') AS artist_name, c.num_albums
FROM c JOIN artist_dump a ON a.artist_id = c.artist_id
WHERE c.artist_id != 1 AND c.artist_id != 2
ORDER BY c.num_albums DESC, c.artist_id
LIMIT 10
