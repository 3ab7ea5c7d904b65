-- Variation rows without their surrogate key: groups crossed with name variations per kept document.
WITH kept AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
g AS (SELECT id, UNNEST(groups.name) AS g, namevariations FROM kept)
SELECT artist_id, band_id, v.Val AS variation
FROM (SELECT id AS artist_id, g.Zid AS band_id, UNNEST(namevariations.name) AS v FROM g)
