-- Place coordinates split at the first comma after dropping one '(' and one ')'.
WITH p AS (
  SELECT place_id, regexp_replace(regexp_replace(coordinates, '^\(', ''), '\)$', '') AS c FROM place_dump),
s AS (SELECT place_id, substr(c, 1, instr(c, ',') - 1) AS lat, substr(c, instr(c, ',') + 1) AS lon, instr(c, ',') AS k FROM p)
SELECT place_id,
  CASE WHEN k > 0 AND regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lat AS DOUBLE) END AS latitude,
  CASE WHEN k > 0 AND regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lon AS DOUBLE) END AS longitude
FROM s
