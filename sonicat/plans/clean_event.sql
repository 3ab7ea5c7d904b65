-- Typed Event rows: sentinel to NULL, integers parsed (junk to NULL), flags t/f.
SELECT
  event_id,
  NULLIF(event_name, '\N') AS event_name,
  CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END AS begin_year,
  CASE WHEN regexp_full_match(begin_month, '-?[0-9]+') THEN TRY_CAST(begin_month AS BIGINT) END AS begin_month,
  CASE WHEN regexp_full_match(begin_day, '-?[0-9]+') THEN TRY_CAST(begin_day AS BIGINT) END AS begin_day,
  CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END AS end_year,
  CASE WHEN regexp_full_match(end_month, '-?[0-9]+') THEN TRY_CAST(end_month AS BIGINT) END AS end_month,
  CASE WHEN regexp_full_match(end_day, '-?[0-9]+') THEN TRY_CAST(end_day AS BIGINT) END AS end_day,
  NULLIF(start_time, '\N') AS start_time,
  CASE WHEN regexp_full_match(event_type, '-?[0-9]+') THEN TRY_CAST(event_type AS BIGINT) END AS event_type,
  CASE WHEN cancelled = 't' THEN TRUE WHEN cancelled = 'f' THEN FALSE END AS cancelled,
  NULLIF(setlist, '\N') AS setlist,
  NULLIF(comment, '\N') AS comment
FROM event_dump
