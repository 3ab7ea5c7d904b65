-- The 20 most used dangling reference values of every relationship.
WITH kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect')
(SELECT 'recording_dump.artist_id' AS child, 'artist_dump.artist_id' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS r FROM recording_dump) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT artist_id AS k FROM artist_dump) WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
UNION ALL
(SELECT 'release_dump.artist_id' AS child, 'artist_dump.artist_id' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS r FROM release_dump) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT artist_id AS k FROM artist_dump) WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
UNION ALL
(SELECT 'release_group_dump.artist_id' AS child, 'artist_dump.artist_id' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS r FROM release_group_dump) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT artist_id AS k FROM artist_dump) WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
UNION ALL
(SELECT 'release_dump.rel_group' AS child, 'release_group_dump.rel_gr_id' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT CASE WHEN regexp_full_match(rel_group, '-?[0-9]+') THEN TRY_CAST(rel_group AS BIGINT) END AS r FROM release_dump) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT rel_gr_id AS k FROM release_group_dump) WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
UNION ALL
(SELECT 'place_dump.area_id' AS child, 'area_dump.area_id' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS r FROM place_dump) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT area_id AS k FROM area_dump) WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
UNION ALL
(SELECT 'artist_dump.area_id' AS child, 'area_dump.area_id' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS r FROM artist_dump) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT area_id AS k FROM area_dump) WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
UNION ALL
(SELECT 'label_dump.label_area_id' AS child, 'area_dump.area_id' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT CASE WHEN regexp_full_match(label_area_id, '-?[0-9]+') THEN TRY_CAST(label_area_id AS BIGINT) END AS r FROM label_dump) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT area_id AS k FROM area_dump) WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
UNION ALL
(SELECT 'area_dump.area_type' AS child, 'code_dump.area_type' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT CASE WHEN regexp_full_match(area_type, '-?[0-9]+') THEN TRY_CAST(area_type AS BIGINT) END AS r FROM area_dump) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT code_id AS k FROM code_dump WHERE code_table = 'area_type') WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
UNION ALL
(SELECT 'label_docs.parentLabel.Zid' AS child, 'label_docs.id' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT parentLabel.Zid AS r FROM kept WHERE parentLabel IS NOT NULL) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT id AS k FROM kept) WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
UNION ALL
(SELECT 'label_docs.sublabels.label.Zid' AS child, 'label_docs.id' AS parent, r AS orphan_value, COUNT(*) AS n_rows
 FROM (SELECT e.Zid AS r FROM (SELECT UNNEST(sublabels.label) AS e FROM kept)) c
 WHERE r IS NOT NULL AND r NOT IN (SELECT k FROM (SELECT id AS k FROM kept) WHERE k IS NOT NULL)
 GROUP BY r ORDER BY n_rows DESC, r LIMIT 20)
