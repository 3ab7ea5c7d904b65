-- Child rows per relationship: NULL references and references with no parent.
WITH kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect')
SELECT 'recording_dump.artist_id' AS child, 'artist_dump.artist_id' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.k IS NULL) AS n_orphans
FROM (SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS r FROM recording_dump) c LEFT JOIN (SELECT DISTINCT k FROM (SELECT artist_id AS k FROM artist_dump)) p ON c.r = p.k
UNION ALL
SELECT 'release_dump.artist_id' AS child, 'artist_dump.artist_id' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.k IS NULL) AS n_orphans
FROM (SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS r FROM release_dump) c LEFT JOIN (SELECT DISTINCT k FROM (SELECT artist_id AS k FROM artist_dump)) p ON c.r = p.k
UNION ALL
SELECT 'release_group_dump.artist_id' AS child, 'artist_dump.artist_id' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.k IS NULL) AS n_orphans
FROM (SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS r FROM release_group_dump) c LEFT JOIN (SELECT DISTINCT k FROM (SELECT artist_id AS k FROM artist_dump)) p ON c.r = p.k
UNION ALL
SELECT 'release_dump.rel_group' AS child, 'release_group_dump.rel_gr_id' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.k IS NULL) AS n_orphans
FROM (SELECT CASE WHEN regexp_full_match(rel_group, '-?[0-9]+') THEN TRY_CAST(rel_group AS BIGINT) END AS r FROM release_dump) c LEFT JOIN (SELECT DISTINCT k FROM (SELECT rel_gr_id AS k FROM release_group_dump)) p ON c.r = p.k
UNION ALL
SELECT 'place_dump.area_id' AS child, 'area_dump.area_id' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.k IS NULL) AS n_orphans
FROM (SELECT CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS r FROM place_dump) c LEFT JOIN (SELECT DISTINCT k FROM (SELECT area_id AS k FROM area_dump)) p ON c.r = p.k
UNION ALL
SELECT 'artist_dump.area_id' AS child, 'area_dump.area_id' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.k IS NULL) AS n_orphans
FROM (SELECT CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS r FROM artist_dump) c LEFT JOIN (SELECT DISTINCT k FROM (SELECT area_id AS k FROM area_dump)) p ON c.r = p.k
UNION ALL
SELECT 'label_dump.label_area_id' AS child, 'area_dump.area_id' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.k IS NULL) AS n_orphans
FROM (SELECT CASE WHEN regexp_full_match(label_area_id, '-?[0-9]+') THEN TRY_CAST(label_area_id AS BIGINT) END AS r FROM label_dump) c LEFT JOIN (SELECT DISTINCT k FROM (SELECT area_id AS k FROM area_dump)) p ON c.r = p.k
UNION ALL
SELECT 'area_dump.area_type' AS child, 'code_dump.area_type' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.k IS NULL) AS n_orphans
FROM (SELECT CASE WHEN regexp_full_match(area_type, '-?[0-9]+') THEN TRY_CAST(area_type AS BIGINT) END AS r FROM area_dump) c LEFT JOIN (SELECT DISTINCT k FROM (SELECT code_id AS k FROM code_dump WHERE code_table = 'area_type')) p ON c.r = p.k
UNION ALL
SELECT 'label_docs.parentLabel.Zid' AS child, 'label_docs.id' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.id IS NULL) AS n_orphans
FROM (SELECT parentLabel.Zid AS r FROM kept WHERE parentLabel IS NOT NULL) c LEFT JOIN (SELECT DISTINCT id FROM kept) p ON c.r = p.id
UNION ALL
SELECT 'label_docs.sublabels.label.Zid' AS child, 'label_docs.id' AS parent, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.r IS NULL) AS n_null_fk,
       COUNT(*) FILTER (WHERE c.r IS NOT NULL AND p.id IS NULL) AS n_orphans
FROM (SELECT e.Zid AS r FROM (SELECT UNNEST(sublabels.label) AS e FROM kept)) c LEFT JOIN (SELECT DISTINCT id FROM kept) p ON c.r = p.id
