-- Typed Area rows: sentinel to NULL, integers parsed (junk to NULL), flags t/f.
SELECT
  area_id,
  NULLIF(area_name, '\N') AS area_name,
  CASE WHEN regexp_full_match(area_type, '-?[0-9]+') THEN TRY_CAST(area_type AS BIGINT) END AS area_type,
  CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END AS begin_year,
  CASE WHEN regexp_full_match(begin_month, '-?[0-9]+') THEN TRY_CAST(begin_month AS BIGINT) END AS begin_month,
  CASE WHEN regexp_full_match(begin_day, '-?[0-9]+') THEN TRY_CAST(begin_day AS BIGINT) END AS begin_day,
  CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END AS end_year,
  CASE WHEN regexp_full_match(end_month, '-?[0-9]+') THEN TRY_CAST(end_month AS BIGINT) END AS end_month,
  CASE WHEN regexp_full_match(end_day, '-?[0-9]+') THEN TRY_CAST(end_day AS BIGINT) END AS end_day,
  CASE WHEN ended = 't' THEN TRUE WHEN ended = 'f' THEN FALSE END AS ended
FROM area_dump
