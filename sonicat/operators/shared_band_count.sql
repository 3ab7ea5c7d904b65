-- Flat artist rows whose name equals a band named by a kept artist document.
WITH ka AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
b AS (SELECT DISTINCT g.Val AS name FROM (SELECT UNNEST(groups.name) AS g FROM ka) WHERE g.Val IS NOT NULL)
SELECT COUNT(*) AS n_artists FROM artist_dump WHERE NULLIF(artist_name, '\N') IN (SELECT name FROM b)
