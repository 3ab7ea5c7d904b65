-- Releases whose group id names no release group, as an outer join plus IS NULL.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(rel_group, '-?[0-9]+') THEN TRY_CAST(rel_group AS BIGINT) END AS rel_group, NULLIF(rel_name, '\N') AS rel_name FROM release_dump)
SELECT r.rel_group AS rel_gr_id, r.rel_name, CAST(NULL AS BIGINT) AS gr_id, CAST(NULL AS VARCHAR) AS rel_group_name
FROM r LEFT JOIN release_group_dump g ON r.rel_group = g.rel_gr_id
WHERE g.rel_gr_id IS NULL
