-- Named parent references of kept labels whose id names no kept label (NULL id included).
WITH kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
m AS (
  SELECT DISTINCT parentLabel.Zid AS par_id, parentLabel.Val AS par_name FROM kept
  WHERE parentLabel.Val IS NOT NULL
    AND (parentLabel.Zid IS NULL OR parentLabel.Zid NOT IN (SELECT id FROM kept)))
SELECT par_id, par_name FROM m
