-- Alias rows without their surrogate key: groups crossed with aliases per kept document.
WITH kept AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
g AS (SELECT id, UNNEST(groups.name) AS g, name.Val AS name, aliases FROM kept)
SELECT artist_id, band_id, name, a.Zid AS alias_id, a.Val AS alias
FROM (SELECT id AS artist_id, g.Zid AS band_id, name, UNNEST(aliases.name) AS a FROM g)
