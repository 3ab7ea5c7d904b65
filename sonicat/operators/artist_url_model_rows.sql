-- Artist URL rows without their surrogate key: groups crossed with URLs per kept document.
WITH kept AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
g AS (SELECT id, UNNEST(groups.name) AS g, urls FROM kept)
SELECT group_id, artist_id, u.Val AS url
FROM (SELECT g.Zid AS group_id, id AS artist_id, UNNEST(urls.url) AS u FROM g)
