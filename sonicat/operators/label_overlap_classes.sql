-- Every distinct label name classed as shared, flat only or nested only, with NOT IN.
WITH kl AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
nn AS (
  SELECT name.Val AS name FROM kl
  UNION ALL
  SELECT DISTINCT parentLabel.Val FROM kl
  WHERE parentLabel.Val IS NOT NULL AND (parentLabel.Zid IS NULL OR parentLabel.Zid NOT IN (SELECT id FROM kl)))
SELECT DISTINCT name AS label_name, 'Shared Labels' AS domain FROM (SELECT NULLIF(label_name, '\N') AS name FROM label_dump) f WHERE name IN (SELECT name FROM nn)
UNION ALL
SELECT DISTINCT name, 'First Catalogue Labels Only' FROM (SELECT NULLIF(label_name, '\N') AS name FROM label_dump) f WHERE name IS NULL OR name NOT IN (SELECT name FROM nn WHERE name IS NOT NULL)
UNION ALL
SELECT DISTINCT name, 'Second Catalogue Labels Only' FROM nn WHERE name IS NULL OR name NOT IN (SELECT name FROM (SELECT NULLIF(label_name, '\N') AS name FROM label_dump) f WHERE name IS NOT NULL)
