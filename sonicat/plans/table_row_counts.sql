-- Row count of every input table.
SELECT 'area_dump' AS table_name, COUNT(*) AS n_rows FROM area_dump
UNION ALL
SELECT 'artist_dump' AS table_name, COUNT(*) AS n_rows FROM artist_dump
UNION ALL
SELECT 'label_dump' AS table_name, COUNT(*) AS n_rows FROM label_dump
UNION ALL
SELECT 'place_dump' AS table_name, COUNT(*) AS n_rows FROM place_dump
UNION ALL
SELECT 'recording_dump' AS table_name, COUNT(*) AS n_rows FROM recording_dump
UNION ALL
SELECT 'release_dump' AS table_name, COUNT(*) AS n_rows FROM release_dump
UNION ALL
SELECT 'release_group_dump' AS table_name, COUNT(*) AS n_rows FROM release_group_dump
UNION ALL
SELECT 'event_dump' AS table_name, COUNT(*) AS n_rows FROM event_dump
UNION ALL
SELECT 'url_dump' AS table_name, COUNT(*) AS n_rows FROM url_dump
UNION ALL
SELECT 'code_dump' AS table_name, COUNT(*) AS n_rows FROM code_dump
UNION ALL
SELECT 'artist_docs' AS table_name, COUNT(*) AS n_rows FROM artist_docs
UNION ALL
SELECT 'label_docs' AS table_name, COUNT(*) AS n_rows FROM label_docs
