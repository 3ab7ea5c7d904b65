-- Is (id, band id) a key of the Artist model? Pairs holding NULL count as values.
WITH kept AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
m AS (SELECT id, g.Zid AS band_id FROM (SELECT id, UNNEST(groups.name) AS g FROM kept))
SELECT COUNT(*) AS n_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT id, band_id FROM m)) AS n_distinct,
       COUNT(*) = (SELECT COUNT(*) FROM (SELECT DISTINCT id, band_id FROM m)) AS is_key
FROM m
