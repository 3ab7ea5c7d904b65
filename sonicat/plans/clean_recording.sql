-- Typed Recording rows: sentinel to NULL, integers parsed (junk to NULL), flags t/f.
SELECT
  rec_id,
  NULLIF(rec_name, '\N') AS rec_name,
  CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id,
  CASE WHEN regexp_full_match(length, '-?[0-9]+') THEN TRY_CAST(length AS BIGINT) END AS length,
  NULLIF(comment, '\N') AS comment
FROM recording_dump
