-- Size and greatest id of the 500 lowest-id rows of every dump.
SELECT 'area_dump' AS table_name, COUNT(*) AS n_rows, MAX(area_id) AS max_id FROM (SELECT area_id FROM area_dump ORDER BY area_id LIMIT 500)
UNION ALL
SELECT 'artist_dump' AS table_name, COUNT(*) AS n_rows, MAX(artist_id) AS max_id FROM (SELECT artist_id FROM artist_dump ORDER BY artist_id LIMIT 500)
UNION ALL
SELECT 'label_dump' AS table_name, COUNT(*) AS n_rows, MAX(label_id) AS max_id FROM (SELECT label_id FROM label_dump ORDER BY label_id LIMIT 500)
UNION ALL
SELECT 'place_dump' AS table_name, COUNT(*) AS n_rows, MAX(place_id) AS max_id FROM (SELECT place_id FROM place_dump ORDER BY place_id LIMIT 500)
UNION ALL
SELECT 'recording_dump' AS table_name, COUNT(*) AS n_rows, MAX(rec_id) AS max_id FROM (SELECT rec_id FROM recording_dump ORDER BY rec_id LIMIT 500)
UNION ALL
SELECT 'release_dump' AS table_name, COUNT(*) AS n_rows, MAX(rel_id) AS max_id FROM (SELECT rel_id FROM release_dump ORDER BY rel_id LIMIT 500)
UNION ALL
SELECT 'release_group_dump' AS table_name, COUNT(*) AS n_rows, MAX(rel_gr_id) AS max_id FROM (SELECT rel_gr_id FROM release_group_dump ORDER BY rel_gr_id LIMIT 500)
UNION ALL
SELECT 'event_dump' AS table_name, COUNT(*) AS n_rows, MAX(event_id) AS max_id FROM (SELECT event_id FROM event_dump ORDER BY event_id LIMIT 500)
UNION ALL
SELECT 'url_dump' AS table_name, COUNT(*) AS n_rows, MAX(url_id) AS max_id FROM (SELECT url_id FROM url_dump ORDER BY url_id LIMIT 500)
