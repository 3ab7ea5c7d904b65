-- Every candidate group of every orphan release, then the first 12 in order of all columns.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(rel_group, '-?[0-9]+') THEN TRY_CAST(rel_group AS BIGINT) END AS rel_group, NULLIF(rel_name, '\N') AS rel_name, CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id
  FROM release_dump),
g AS (
  SELECT rel_gr_id, NULLIF(rel_gr_name, '\N') AS rel_gr_name, CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id
  FROM release_group_dump),
a AS (SELECT artist_id, NULLIF(artist_name, '\N') AS artist_name FROM artist_dump),
o AS (SELECT r.* FROM r LEFT JOIN g ON r.rel_group = g.rel_gr_id WHERE g.rel_gr_id IS NULL)
SELECT o.rel_group AS rel_gr_id, o.rel_name, o.artist_id AS rel_artist_id, c.rel_gr_id AS gr_id,
       c.rel_gr_name AS rel_group_name, c.artist_id AS rg_artist_id, a.artist_id, a.artist_name
FROM o JOIN a ON a.artist_id = o.artist_id JOIN g c ON c.artist_id = a.artist_id
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST,
         7 NULLS FIRST, 8 NULLS FIRST
LIMIT 12
