-- Label URL rows without their surrogate key: one per URL of a kept label document.
WITH kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect')
SELECT label_id, e.Val AS url FROM (SELECT id AS label_id, UNNEST(urls.url) AS e FROM kept)
