-- Each kept label with the name of the kept label whose id is its parent id.
WITH kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
l AS (SELECT id AS label_id, name.Val AS label_name, parentLabel.Zid AS par_id, parentLabel.Val AS par_name FROM kept)
SELECT c.label_id, c.label_name, c.par_id, c.par_name, p.label_name AS parent_label_name
FROM l c LEFT JOIN l p ON p.label_id = c.par_id
