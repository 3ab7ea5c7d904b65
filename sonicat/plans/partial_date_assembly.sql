-- Artist begin and end dates from their parts, two-digit years widened around 30.
WITH a AS (
  SELECT artist_id,
    CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END AS begin_year,
    CASE WHEN regexp_full_match(begin_month, '-?[0-9]+') THEN TRY_CAST(begin_month AS BIGINT) END AS begin_month,
    CASE WHEN regexp_full_match(begin_day, '-?[0-9]+') THEN TRY_CAST(begin_day AS BIGINT) END AS begin_day,
    CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END AS end_year,
    CASE WHEN regexp_full_match(end_month, '-?[0-9]+') THEN TRY_CAST(end_month AS BIGINT) END AS end_month,
    CASE WHEN regexp_full_match(end_day, '-?[0-9]+') THEN TRY_CAST(end_day AS BIGINT) END AS end_day
  FROM artist_dump),
w AS (
  SELECT artist_id, CASE WHEN begin_year BETWEEN 0 AND 99 THEN CASE WHEN begin_year < 30 THEN begin_year + 2000 ELSE begin_year + 1900 END ELSE begin_year END AS byr, begin_month AS bm, begin_day AS bd,
         CASE WHEN end_year BETWEEN 0 AND 99 THEN CASE WHEN end_year < 30 THEN end_year + 2000 ELSE end_year + 1900 END ELSE end_year END AS ey, end_month AS em, end_day AS ed
  FROM a)
SELECT artist_id,
  CASE WHEN byr BETWEEN 1 AND 9999 AND bm BETWEEN 1 AND 12 AND bd BETWEEN 1 AND 31
       THEN TRY_CAST(printf('%04d-%02d-%02d', byr, bm, bd) AS DATE) END AS begin_date,
  CASE WHEN ey BETWEEN 1 AND 9999 AND em BETWEEN 1 AND 12 AND ed BETWEEN 1 AND 31
       THEN TRY_CAST(printf('%04d-%02d-%02d', ey, em, ed) AS DATE) END AS end_date
FROM w
