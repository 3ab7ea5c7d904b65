-- Release groups, and those that releases name but the dump lacks, told by their first release.
WITH g AS (
  SELECT rel_gr_id, NULLIF(rel_gr_name, '\N') AS rel_gr_name,
         CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id,
         CASE WHEN regexp_full_match(rel_gr_type, '-?[0-9]+') THEN TRY_CAST(rel_gr_type AS BIGINT) END AS rel_gr_type,
         NULLIF(comment, '\N') AS comment
  FROM release_group_dump),
r AS (
  SELECT rel_id, NULLIF(rel_name, '\N') AS rel_name,
         CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id,
         CASE WHEN regexp_full_match(rel_group, '-?[0-9]+') THEN TRY_CAST(rel_group AS BIGINT) END AS rel_group
  FROM release_dump)
SELECT *, false AS restored FROM g
UNION ALL
SELECT rel_group, rel_name, artist_id, NULL, NULL, true
FROM (SELECT * FROM r WHERE rel_group IS NOT NULL AND rel_group NOT IN (SELECT rel_gr_id FROM g)
      QUALIFY row_number() OVER (PARTITION BY rel_group ORDER BY rel_id) = 1)
