-- Typed Release rows: sentinel to NULL, integers parsed (junk to NULL), flags t/f.
SELECT
  rel_id,
  NULLIF(rel_name, '\N') AS rel_name,
  CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id,
  CASE WHEN regexp_full_match(rel_group, '-?[0-9]+') THEN TRY_CAST(rel_group AS BIGINT) END AS rel_group,
  CASE WHEN regexp_full_match(status, '-?[0-9]+') THEN TRY_CAST(status AS BIGINT) END AS status,
  CASE WHEN regexp_full_match(packaging, '-?[0-9]+') THEN TRY_CAST(packaging AS BIGINT) END AS packaging,
  CASE WHEN regexp_full_match(language, '-?[0-9]+') THEN TRY_CAST(language AS BIGINT) END AS language,
  CASE WHEN regexp_full_match(script, '-?[0-9]+') THEN TRY_CAST(script AS BIGINT) END AS script,
  NULLIF(barcode, '\N') AS barcode,
  NULLIF(comment, '\N') AS comment,
  CASE WHEN regexp_full_match(quality, '-?[0-9]+') THEN TRY_CAST(quality AS BIGINT) END AS quality
FROM release_dump
