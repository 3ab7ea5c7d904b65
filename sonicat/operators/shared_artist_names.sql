-- Nested artist names, then band names, equal to a flat artist name OR sort name; stacked.
WITH ka AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
a AS (SELECT NULLIF(artist_name, '\N') AS artist_name, NULLIF(sort_name, '\N') AS sort_name FROM artist_dump),
n AS (SELECT DISTINCT realname.Val AS name FROM ka WHERE len(groups.name) > 0 AND realname.Val IS NOT NULL),
b AS (SELECT DISTINCT g.Val AS name FROM (SELECT UNNEST(groups.name) AS g FROM ka) WHERE g.Val IS NOT NULL)
SELECT n.name AS nested_name FROM n WHERE EXISTS (SELECT 1 FROM a WHERE a.artist_name = n.name OR a.sort_name = n.name)
UNION ALL
SELECT b.name FROM b WHERE EXISTS (SELECT 1 FROM a WHERE a.artist_name = b.name OR a.sort_name = b.name)
