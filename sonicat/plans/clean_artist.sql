-- Typed Artist rows: sentinel to NULL, integers parsed (junk to NULL), flags t/f.
SELECT
  artist_id,
  NULLIF(artist_name, '\N') AS artist_name,
  NULLIF(sort_name, '\N') AS sort_name,
  CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END AS begin_year,
  CASE WHEN regexp_full_match(begin_month, '-?[0-9]+') THEN TRY_CAST(begin_month AS BIGINT) END AS begin_month,
  CASE WHEN regexp_full_match(begin_day, '-?[0-9]+') THEN TRY_CAST(begin_day AS BIGINT) END AS begin_day,
  CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END AS end_year,
  CASE WHEN regexp_full_match(end_month, '-?[0-9]+') THEN TRY_CAST(end_month AS BIGINT) END AS end_month,
  CASE WHEN regexp_full_match(end_day, '-?[0-9]+') THEN TRY_CAST(end_day AS BIGINT) END AS end_day,
  CASE WHEN regexp_full_match(artist_type, '-?[0-9]+') THEN TRY_CAST(artist_type AS BIGINT) END AS artist_type,
  CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS area_id,
  CASE WHEN regexp_full_match(gender, '-?[0-9]+') THEN TRY_CAST(gender AS BIGINT) END AS gender,
  NULLIF(comment, '\N') AS comment,
  CASE WHEN ended = 't' THEN TRUE WHEN ended = 'f' THEN FALSE END AS ended,
  CASE WHEN regexp_full_match(begin_area_id, '-?[0-9]+') THEN TRY_CAST(begin_area_id AS BIGINT) END AS begin_area_id,
  CASE WHEN regexp_full_match(end_area_id, '-?[0-9]+') THEN TRY_CAST(end_area_id AS BIGINT) END AS end_area_id
FROM artist_dump
