-- Row counts of the seven tables the nested-catalogue job writes.
WITH ka AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
kl AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
m AS (
  SELECT DISTINCT parentLabel.Zid AS par_id, parentLabel.Val AS par_name FROM kl
  WHERE parentLabel.Val IS NOT NULL AND (parentLabel.Zid IS NULL OR parentLabel.Zid NOT IN (SELECT id FROM kl))),
g AS (SELECT id, UNNEST(groups.name) AS g, urls, aliases, namevariations FROM ka)
SELECT 'Label' AS table_name, (SELECT COUNT(*) FROM kl) + (SELECT COUNT(*) FROM m) AS n_rows
UNION ALL SELECT 'Label_URL', COUNT(*) FROM (SELECT UNNEST(urls.url) FROM kl)
UNION ALL SELECT 'Artist', COUNT(*) FROM g
UNION ALL SELECT 'Artist_URL', COUNT(*) FROM (SELECT UNNEST(urls.url) FROM g)
UNION ALL SELECT 'Band', COUNT(*) FROM (SELECT DISTINCT g.Val, g.Zid FROM g)
UNION ALL SELECT 'Aliases', COUNT(*) FROM (SELECT UNNEST(aliases.name) FROM g)
UNION ALL SELECT 'Variations', COUNT(*) FROM (SELECT UNNEST(namevariations.name) FROM g)
