-- Distinct (name, id) of the groups named by kept artist documents.
WITH kept AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect')
SELECT DISTINCT g.Val AS name, g.Zid AS id FROM (SELECT UNNEST(groups.name) AS g FROM kept)
