-- Distinct nested label names (kept names and stub parent names) equal to a flat label name.
WITH kl AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
nn AS (
  SELECT name.Val AS name FROM kl
  UNION ALL
  SELECT DISTINCT parentLabel.Val FROM kl
  WHERE parentLabel.Val IS NOT NULL AND (parentLabel.Zid IS NULL OR parentLabel.Zid NOT IN (SELECT id FROM kl)))
SELECT DISTINCT name AS nested_label_name FROM nn WHERE name IN (SELECT NULLIF(label_name, '\N') FROM label_dump)
