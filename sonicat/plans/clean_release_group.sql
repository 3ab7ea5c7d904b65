-- Typed Release_Group rows: sentinel to NULL, integers parsed (junk to NULL), flags t/f.
SELECT
  rel_gr_id,
  NULLIF(rel_gr_name, '\N') AS rel_gr_name,
  CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id,
  CASE WHEN regexp_full_match(rel_gr_type, '-?[0-9]+') THEN TRY_CAST(rel_gr_type AS BIGINT) END AS rel_gr_type,
  NULLIF(comment, '\N') AS comment
FROM release_group_dump
