-- Root and depth of every repaired label by walking parent links; cycles give NULL.
WITH RECURSIVE
kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
l AS (SELECT id AS label_id, parentLabel.Val AS par_name, parentLabel.Zid AS par_id FROM kept),
m AS (
  SELECT DISTINCT par_id, par_name FROM l
  WHERE par_name IS NOT NULL AND (par_id IS NULL OR par_id NOT IN (SELECT id FROM kept))),
a AS (
  SELECT par_name, par_id AS old_id,
         (SELECT MAX(id) FROM kept) + ROW_NUMBER() OVER (ORDER BY par_id NULLS FIRST, par_name) AS new_id
  FROM m),
r AS (
  SELECT l.label_id, COALESCE(a.new_id, l.par_id) AS par_id
  FROM l LEFT JOIN a ON l.par_id IS NOT DISTINCT FROM a.old_id AND l.par_name IS NOT DISTINCT FROM a.par_name
  UNION ALL
  SELECT new_id, CAST(NULL AS BIGINT) FROM a),
walk(start, cur, depth, path) AS (
  SELECT label_id, label_id, 0, [label_id] FROM r
  UNION ALL
  SELECT w.start, p.label_id, w.depth + 1, list_append(w.path, p.label_id)
  FROM walk w JOIN r c ON c.label_id = w.cur JOIN r p ON p.label_id = c.par_id
  WHERE NOT list_contains(w.path, p.label_id)),
last AS (SELECT start, arg_max(cur, depth) AS cur, MAX(depth) AS depth FROM walk GROUP BY start)
SELECT last.start AS label_id,
       CASE WHEN p.label_id IS NULL THEN last.cur END AS root_id,
       CAST(CASE WHEN p.label_id IS NULL THEN last.depth END AS INTEGER) AS depth
FROM last JOIN r c ON c.label_id = last.cur LEFT JOIN r p ON p.label_id = c.par_id
