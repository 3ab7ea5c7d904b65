-- Connected clusters of kept artist documents and their groups, by recursive reachability.
WITH RECURSIVE
kept AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
e0 AS (SELECT id AS a, g.Zid AS b FROM (SELECT id, UNNEST(groups.name) AS g FROM kept) WHERE g.Zid IS NOT NULL),
e AS (SELECT a, b FROM e0 UNION SELECT b, a FROM e0),
nodes AS (SELECT id AS n FROM kept UNION SELECT a FROM e),
reach(n, m) AS (SELECT n, n FROM nodes UNION SELECT r.n, e.b FROM reach r JOIN e ON e.a = r.m)
SELECT n AS node_id, MIN(m) AS component_id, COUNT(*) AS component_size FROM reach GROUP BY n
