-- Lookup ids of the code dump that no child row refers to.
SELECT 'area_type' AS lookup, 'area_dump.area_type' AS child, COUNT(*) AS n_lookup,
       COUNT(*) FILTER (WHERE code_id NOT IN (SELECT v FROM (SELECT CASE WHEN regexp_full_match(area_type, '-?[0-9]+') THEN TRY_CAST(area_type AS BIGINT) END AS v FROM area_dump) WHERE v IS NOT NULL)) AS n_unused
FROM (SELECT DISTINCT code_id FROM code_dump WHERE code_table = 'area_type')
UNION ALL
SELECT 'language' AS lookup, 'release_dump.language' AS child, COUNT(*) AS n_lookup,
       COUNT(*) FILTER (WHERE code_id NOT IN (SELECT v FROM (SELECT CASE WHEN regexp_full_match(language, '-?[0-9]+') THEN TRY_CAST(language AS BIGINT) END AS v FROM release_dump) WHERE v IS NOT NULL)) AS n_unused
FROM (SELECT DISTINCT code_id FROM code_dump WHERE code_table = 'language')
UNION ALL
SELECT 'release_status' AS lookup, 'release_dump.status' AS child, COUNT(*) AS n_lookup,
       COUNT(*) FILTER (WHERE code_id NOT IN (SELECT v FROM (SELECT CASE WHEN regexp_full_match(status, '-?[0-9]+') THEN TRY_CAST(status AS BIGINT) END AS v FROM release_dump) WHERE v IS NOT NULL)) AS n_unused
FROM (SELECT DISTINCT code_id FROM code_dump WHERE code_table = 'release_status')
UNION ALL
SELECT 'label_type' AS lookup, 'label_dump.label_type' AS child, COUNT(*) AS n_lookup,
       COUNT(*) FILTER (WHERE code_id NOT IN (SELECT v FROM (SELECT CASE WHEN regexp_full_match(label_type, '-?[0-9]+') THEN TRY_CAST(label_type AS BIGINT) END AS v FROM label_dump) WHERE v IS NOT NULL)) AS n_unused
FROM (SELECT DISTINCT code_id FROM code_dump WHERE code_table = 'label_type')
UNION ALL
SELECT 'place_type' AS lookup, 'place_dump.place_type' AS child, COUNT(*) AS n_lookup,
       COUNT(*) FILTER (WHERE code_id NOT IN (SELECT v FROM (SELECT CASE WHEN regexp_full_match(place_type, '-?[0-9]+') THEN TRY_CAST(place_type AS BIGINT) END AS v FROM place_dump) WHERE v IS NOT NULL)) AS n_unused
FROM (SELECT DISTINCT code_id FROM code_dump WHERE code_table = 'place_type')
UNION ALL
SELECT 'release_group_type' AS lookup, 'release_group_dump.rel_gr_type' AS child, COUNT(*) AS n_lookup,
       COUNT(*) FILTER (WHERE code_id NOT IN (SELECT v FROM (SELECT CASE WHEN regexp_full_match(rel_gr_type, '-?[0-9]+') THEN TRY_CAST(rel_gr_type AS BIGINT) END AS v FROM release_group_dump) WHERE v IS NOT NULL)) AS n_unused
FROM (SELECT DISTINCT code_id FROM code_dump WHERE code_table = 'release_group_type')
UNION ALL
SELECT 'event_type' AS lookup, 'event_dump.event_type' AS child, COUNT(*) AS n_lookup,
       COUNT(*) FILTER (WHERE code_id NOT IN (SELECT v FROM (SELECT CASE WHEN regexp_full_match(event_type, '-?[0-9]+') THEN TRY_CAST(event_type AS BIGINT) END AS v FROM event_dump) WHERE v IS NOT NULL)) AS n_unused
FROM (SELECT DISTINCT code_id FROM code_dump WHERE code_table = 'event_type')
UNION ALL
SELECT 'artist_type' AS lookup, 'artist_dump.artist_type' AS child, COUNT(*) AS n_lookup,
       COUNT(*) FILTER (WHERE code_id NOT IN (SELECT v FROM (SELECT CASE WHEN regexp_full_match(artist_type, '-?[0-9]+') THEN TRY_CAST(artist_type AS BIGINT) END AS v FROM artist_dump) WHERE v IS NOT NULL)) AS n_unused
FROM (SELECT DISTINCT code_id FROM code_dump WHERE code_table = 'artist_type')
UNION ALL
SELECT 'gender' AS lookup, 'artist_dump.gender' AS child, COUNT(*) AS n_lookup,
       COUNT(*) FILTER (WHERE code_id NOT IN (SELECT v FROM (SELECT CASE WHEN regexp_full_match(gender, '-?[0-9]+') THEN TRY_CAST(gender AS BIGINT) END AS v FROM artist_dump) WHERE v IS NOT NULL)) AS n_unused
FROM (SELECT DISTINCT code_id FROM code_dump WHERE code_table = 'gender')
