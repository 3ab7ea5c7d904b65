-- Rows, distinct values and NULLs of each table's id column.
SELECT 'area_dump' AS table_name, 'area_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT area_id) AS n_distinct,
       COUNT(*) - COUNT(area_id) AS n_null, COUNT(*) = COUNT(DISTINCT area_id) AS is_key FROM area_dump
UNION ALL
SELECT 'artist_dump' AS table_name, 'artist_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT artist_id) AS n_distinct,
       COUNT(*) - COUNT(artist_id) AS n_null, COUNT(*) = COUNT(DISTINCT artist_id) AS is_key FROM artist_dump
UNION ALL
SELECT 'label_dump' AS table_name, 'label_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT label_id) AS n_distinct,
       COUNT(*) - COUNT(label_id) AS n_null, COUNT(*) = COUNT(DISTINCT label_id) AS is_key FROM label_dump
UNION ALL
SELECT 'place_dump' AS table_name, 'place_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT place_id) AS n_distinct,
       COUNT(*) - COUNT(place_id) AS n_null, COUNT(*) = COUNT(DISTINCT place_id) AS is_key FROM place_dump
UNION ALL
SELECT 'recording_dump' AS table_name, 'rec_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT rec_id) AS n_distinct,
       COUNT(*) - COUNT(rec_id) AS n_null, COUNT(*) = COUNT(DISTINCT rec_id) AS is_key FROM recording_dump
UNION ALL
SELECT 'release_dump' AS table_name, 'rel_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT rel_id) AS n_distinct,
       COUNT(*) - COUNT(rel_id) AS n_null, COUNT(*) = COUNT(DISTINCT rel_id) AS is_key FROM release_dump
UNION ALL
SELECT 'release_group_dump' AS table_name, 'rel_gr_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT rel_gr_id) AS n_distinct,
       COUNT(*) - COUNT(rel_gr_id) AS n_null, COUNT(*) = COUNT(DISTINCT rel_gr_id) AS is_key FROM release_group_dump
UNION ALL
SELECT 'event_dump' AS table_name, 'event_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT event_id) AS n_distinct,
       COUNT(*) - COUNT(event_id) AS n_null, COUNT(*) = COUNT(DISTINCT event_id) AS is_key FROM event_dump
UNION ALL
SELECT 'url_dump' AS table_name, 'url_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT url_id) AS n_distinct,
       COUNT(*) - COUNT(url_id) AS n_null, COUNT(*) = COUNT(DISTINCT url_id) AS is_key FROM url_dump
UNION ALL
SELECT 'language' AS table_name, 'code_id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT code_id) AS n_distinct,
       COUNT(*) - COUNT(code_id) AS n_null, COUNT(*) = COUNT(DISTINCT code_id) AS is_key FROM code_dump WHERE code_table = 'language'
UNION ALL
SELECT 'artist_docs' AS table_name, 'id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT id) AS n_distinct,
       COUNT(*) - COUNT(id) AS n_null, COUNT(*) = COUNT(DISTINCT id) AS is_key FROM artist_docs
UNION ALL
SELECT 'label_docs' AS table_name, 'id' AS column_name, COUNT(*) AS n_rows, COUNT(DISTINCT id) AS n_distinct,
       COUNT(*) - COUNT(id) AS n_null, COUNT(*) = COUNT(DISTINCT id) AS is_key FROM label_docs
