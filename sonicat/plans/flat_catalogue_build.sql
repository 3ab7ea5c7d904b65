-- Figures of every table the flat-catalogue job writes: rows, distinct keys, quarantined rows.
SELECT 'Area' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT area_id) AS n_distinct_keys,
       COUNT(*) FILTER (WHERE (area_type IS NOT NULL AND area_type <> '\N' AND area_type <> '' AND CASE WHEN regexp_full_match(area_type, '-?[0-9]+') THEN TRY_CAST(area_type AS BIGINT) END IS NULL) OR (begin_year IS NOT NULL AND begin_year <> '\N' AND begin_year <> '' AND CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END IS NULL) OR (begin_month IS NOT NULL AND begin_month <> '\N' AND begin_month <> '' AND CASE WHEN regexp_full_match(begin_month, '-?[0-9]+') THEN TRY_CAST(begin_month AS BIGINT) END IS NULL) OR (begin_day IS NOT NULL AND begin_day <> '\N' AND begin_day <> '' AND CASE WHEN regexp_full_match(begin_day, '-?[0-9]+') THEN TRY_CAST(begin_day AS BIGINT) END IS NULL) OR (end_year IS NOT NULL AND end_year <> '\N' AND end_year <> '' AND CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END IS NULL) OR (end_month IS NOT NULL AND end_month <> '\N' AND end_month <> '' AND CASE WHEN regexp_full_match(end_month, '-?[0-9]+') THEN TRY_CAST(end_month AS BIGINT) END IS NULL) OR (end_day IS NOT NULL AND end_day <> '\N' AND end_day <> '' AND CASE WHEN regexp_full_match(end_day, '-?[0-9]+') THEN TRY_CAST(end_day AS BIGINT) END IS NULL)) AS n_quarantined
FROM area_dump
UNION ALL
SELECT 'Artist' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT artist_id) AS n_distinct_keys,
       COUNT(*) FILTER (WHERE (begin_year IS NOT NULL AND begin_year <> '\N' AND begin_year <> '' AND CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END IS NULL) OR (begin_month IS NOT NULL AND begin_month <> '\N' AND begin_month <> '' AND CASE WHEN regexp_full_match(begin_month, '-?[0-9]+') THEN TRY_CAST(begin_month AS BIGINT) END IS NULL) OR (begin_day IS NOT NULL AND begin_day <> '\N' AND begin_day <> '' AND CASE WHEN regexp_full_match(begin_day, '-?[0-9]+') THEN TRY_CAST(begin_day AS BIGINT) END IS NULL) OR (end_year IS NOT NULL AND end_year <> '\N' AND end_year <> '' AND CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END IS NULL) OR (end_month IS NOT NULL AND end_month <> '\N' AND end_month <> '' AND CASE WHEN regexp_full_match(end_month, '-?[0-9]+') THEN TRY_CAST(end_month AS BIGINT) END IS NULL) OR (end_day IS NOT NULL AND end_day <> '\N' AND end_day <> '' AND CASE WHEN regexp_full_match(end_day, '-?[0-9]+') THEN TRY_CAST(end_day AS BIGINT) END IS NULL) OR (artist_type IS NOT NULL AND artist_type <> '\N' AND artist_type <> '' AND CASE WHEN regexp_full_match(artist_type, '-?[0-9]+') THEN TRY_CAST(artist_type AS BIGINT) END IS NULL) OR (area_id IS NOT NULL AND area_id <> '\N' AND area_id <> '' AND CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END IS NULL) OR (gender IS NOT NULL AND gender <> '\N' AND gender <> '' AND CASE WHEN regexp_full_match(gender, '-?[0-9]+') THEN TRY_CAST(gender AS BIGINT) END IS NULL) OR (begin_area_id IS NOT NULL AND begin_area_id <> '\N' AND begin_area_id <> '' AND CASE WHEN regexp_full_match(begin_area_id, '-?[0-9]+') THEN TRY_CAST(begin_area_id AS BIGINT) END IS NULL) OR (end_area_id IS NOT NULL AND end_area_id <> '\N' AND end_area_id <> '' AND CASE WHEN regexp_full_match(end_area_id, '-?[0-9]+') THEN TRY_CAST(end_area_id AS BIGINT) END IS NULL)) AS n_quarantined
FROM artist_dump
UNION ALL
SELECT 'Event' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT event_id) AS n_distinct_keys,
       COUNT(*) FILTER (WHERE (begin_year IS NOT NULL AND begin_year <> '\N' AND begin_year <> '' AND CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END IS NULL) OR (begin_month IS NOT NULL AND begin_month <> '\N' AND begin_month <> '' AND CASE WHEN regexp_full_match(begin_month, '-?[0-9]+') THEN TRY_CAST(begin_month AS BIGINT) END IS NULL) OR (begin_day IS NOT NULL AND begin_day <> '\N' AND begin_day <> '' AND CASE WHEN regexp_full_match(begin_day, '-?[0-9]+') THEN TRY_CAST(begin_day AS BIGINT) END IS NULL) OR (end_year IS NOT NULL AND end_year <> '\N' AND end_year <> '' AND CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END IS NULL) OR (end_month IS NOT NULL AND end_month <> '\N' AND end_month <> '' AND CASE WHEN regexp_full_match(end_month, '-?[0-9]+') THEN TRY_CAST(end_month AS BIGINT) END IS NULL) OR (end_day IS NOT NULL AND end_day <> '\N' AND end_day <> '' AND CASE WHEN regexp_full_match(end_day, '-?[0-9]+') THEN TRY_CAST(end_day AS BIGINT) END IS NULL) OR (event_type IS NOT NULL AND event_type <> '\N' AND event_type <> '' AND CASE WHEN regexp_full_match(event_type, '-?[0-9]+') THEN TRY_CAST(event_type AS BIGINT) END IS NULL)) AS n_quarantined
FROM event_dump
UNION ALL
SELECT 'Label' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT label_id) AS n_distinct_keys,
       COUNT(*) FILTER (WHERE (begin_year IS NOT NULL AND begin_year <> '\N' AND begin_year <> '' AND CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END IS NULL) OR (begin_month IS NOT NULL AND begin_month <> '\N' AND begin_month <> '' AND CASE WHEN regexp_full_match(begin_month, '-?[0-9]+') THEN TRY_CAST(begin_month AS BIGINT) END IS NULL) OR (begin_day IS NOT NULL AND begin_day <> '\N' AND begin_day <> '' AND CASE WHEN regexp_full_match(begin_day, '-?[0-9]+') THEN TRY_CAST(begin_day AS BIGINT) END IS NULL) OR (end_year IS NOT NULL AND end_year <> '\N' AND end_year <> '' AND CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END IS NULL) OR (end_month IS NOT NULL AND end_month <> '\N' AND end_month <> '' AND CASE WHEN regexp_full_match(end_month, '-?[0-9]+') THEN TRY_CAST(end_month AS BIGINT) END IS NULL) OR (end_day IS NOT NULL AND end_day <> '\N' AND end_day <> '' AND CASE WHEN regexp_full_match(end_day, '-?[0-9]+') THEN TRY_CAST(end_day AS BIGINT) END IS NULL) OR (label_code IS NOT NULL AND label_code <> '\N' AND label_code <> '' AND CASE WHEN regexp_full_match(label_code, '-?[0-9]+') THEN TRY_CAST(label_code AS BIGINT) END IS NULL) OR (label_type IS NOT NULL AND label_type <> '\N' AND label_type <> '' AND CASE WHEN regexp_full_match(label_type, '-?[0-9]+') THEN TRY_CAST(label_type AS BIGINT) END IS NULL) OR (label_area_id IS NOT NULL AND label_area_id <> '\N' AND label_area_id <> '' AND CASE WHEN regexp_full_match(label_area_id, '-?[0-9]+') THEN TRY_CAST(label_area_id AS BIGINT) END IS NULL)) AS n_quarantined
FROM label_dump
UNION ALL
SELECT 'Place' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT place_id) AS n_distinct_keys,
       COUNT(*) FILTER (WHERE (place_type IS NOT NULL AND place_type <> '\N' AND place_type <> '' AND CASE WHEN regexp_full_match(place_type, '-?[0-9]+') THEN TRY_CAST(place_type AS BIGINT) END IS NULL) OR (area_id IS NOT NULL AND area_id <> '\N' AND area_id <> '' AND CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END IS NULL) OR (begin_year IS NOT NULL AND begin_year <> '\N' AND begin_year <> '' AND CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END IS NULL) OR (begin_month IS NOT NULL AND begin_month <> '\N' AND begin_month <> '' AND CASE WHEN regexp_full_match(begin_month, '-?[0-9]+') THEN TRY_CAST(begin_month AS BIGINT) END IS NULL) OR (begin_day IS NOT NULL AND begin_day <> '\N' AND begin_day <> '' AND CASE WHEN regexp_full_match(begin_day, '-?[0-9]+') THEN TRY_CAST(begin_day AS BIGINT) END IS NULL) OR (end_year IS NOT NULL AND end_year <> '\N' AND end_year <> '' AND CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END IS NULL) OR (end_month IS NOT NULL AND end_month <> '\N' AND end_month <> '' AND CASE WHEN regexp_full_match(end_month, '-?[0-9]+') THEN TRY_CAST(end_month AS BIGINT) END IS NULL) OR (end_day IS NOT NULL AND end_day <> '\N' AND end_day <> '' AND CASE WHEN regexp_full_match(end_day, '-?[0-9]+') THEN TRY_CAST(end_day AS BIGINT) END IS NULL)) AS n_quarantined
FROM place_dump
UNION ALL
SELECT 'Recording' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT rec_id) AS n_distinct_keys,
       COUNT(*) FILTER (WHERE (artist_id IS NOT NULL AND artist_id <> '\N' AND artist_id <> '' AND CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END IS NULL) OR (length IS NOT NULL AND length <> '\N' AND length <> '' AND CASE WHEN regexp_full_match(length, '-?[0-9]+') THEN TRY_CAST(length AS BIGINT) END IS NULL)) AS n_quarantined
FROM recording_dump
UNION ALL
SELECT 'Release' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT rel_id) AS n_distinct_keys,
       COUNT(*) FILTER (WHERE (artist_id IS NOT NULL AND artist_id <> '\N' AND artist_id <> '' AND CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END IS NULL) OR (rel_group IS NOT NULL AND rel_group <> '\N' AND rel_group <> '' AND CASE WHEN regexp_full_match(rel_group, '-?[0-9]+') THEN TRY_CAST(rel_group AS BIGINT) END IS NULL) OR (status IS NOT NULL AND status <> '\N' AND status <> '' AND CASE WHEN regexp_full_match(status, '-?[0-9]+') THEN TRY_CAST(status AS BIGINT) END IS NULL) OR (packaging IS NOT NULL AND packaging <> '\N' AND packaging <> '' AND CASE WHEN regexp_full_match(packaging, '-?[0-9]+') THEN TRY_CAST(packaging AS BIGINT) END IS NULL) OR (language IS NOT NULL AND language <> '\N' AND language <> '' AND CASE WHEN regexp_full_match(language, '-?[0-9]+') THEN TRY_CAST(language AS BIGINT) END IS NULL) OR (script IS NOT NULL AND script <> '\N' AND script <> '' AND CASE WHEN regexp_full_match(script, '-?[0-9]+') THEN TRY_CAST(script AS BIGINT) END IS NULL) OR (quality IS NOT NULL AND quality <> '\N' AND quality <> '' AND CASE WHEN regexp_full_match(quality, '-?[0-9]+') THEN TRY_CAST(quality AS BIGINT) END IS NULL)) AS n_quarantined
FROM release_dump
UNION ALL
SELECT 'Release_Group' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT rel_gr_id) AS n_distinct_keys,
       COUNT(*) FILTER (WHERE (artist_id IS NOT NULL AND artist_id <> '\N' AND artist_id <> '' AND CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END IS NULL) OR (rel_gr_type IS NOT NULL AND rel_gr_type <> '\N' AND rel_gr_type <> '' AND CASE WHEN regexp_full_match(rel_gr_type, '-?[0-9]+') THEN TRY_CAST(rel_gr_type AS BIGINT) END IS NULL)) AS n_quarantined
FROM release_group_dump
UNION ALL
SELECT 'URL' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT url_id) AS n_distinct_keys,
       COUNT(*) FILTER (WHERE FALSE) AS n_quarantined
FROM url_dump
UNION ALL
SELECT 'Language', COUNT(*), COUNT(DISTINCT code_id), 0
FROM (SELECT DISTINCT code_id, NULLIF(code_name, '\N'), NULLIF(code_short, '\N') FROM code_dump WHERE code_table = 'language')
UNION ALL
SELECT code_table, COUNT(*), COUNT(DISTINCT code_id), 0
FROM (SELECT DISTINCT code_table, code_id, NULLIF(code_name, '\N'), NULLIF(code_short, '\N'), NULLIF(comment, '\N')
      FROM code_dump WHERE code_table <> 'language')
GROUP BY code_table
