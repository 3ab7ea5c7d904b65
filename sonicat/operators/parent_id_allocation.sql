-- New ids for missing parents: greatest id plus position by (old id NULLS FIRST, name).
WITH kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
m AS (
  SELECT DISTINCT parentLabel.Zid AS par_id, parentLabel.Val AS par_name FROM kept
  WHERE parentLabel.Val IS NOT NULL
    AND (parentLabel.Zid IS NULL OR parentLabel.Zid NOT IN (SELECT id FROM kept))),
a AS (
  SELECT par_name, par_id AS old_id,
         (SELECT MAX(id) FROM kept) + ROW_NUMBER() OVER (ORDER BY par_id NULLS FIRST, par_name) AS new_id
  FROM m)
SELECT par_name, old_id, new_id FROM a
