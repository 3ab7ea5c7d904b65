-- Labels relinked to their new parent stubs, plus one stub row per missing parent.
WITH kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
l AS (SELECT id AS label_id, contactinfo.Val AS label_contact, parentLabel.Val AS par_name,
             parentLabel.Zid AS par_id, name.Val AS label_name, profile.Val AS label_profile FROM kept),
m AS (
  SELECT DISTINCT parentLabel.Zid AS par_id, parentLabel.Val AS par_name FROM kept
  WHERE parentLabel.Val IS NOT NULL
    AND (parentLabel.Zid IS NULL OR parentLabel.Zid NOT IN (SELECT id FROM kept))),
a AS (
  SELECT par_name, par_id AS old_id,
         (SELECT MAX(id) FROM kept) + ROW_NUMBER() OVER (ORDER BY par_id NULLS FIRST, par_name) AS new_id
  FROM m)
SELECT l.label_id, l.label_contact, l.par_name, COALESCE(a.new_id, l.par_id) AS par_id, l.label_name, l.label_profile
FROM l LEFT JOIN a ON l.par_id IS NOT DISTINCT FROM a.old_id AND l.par_name IS NOT DISTINCT FROM a.par_name
UNION ALL
SELECT new_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), par_name, CAST(NULL AS VARCHAR)
FROM a
