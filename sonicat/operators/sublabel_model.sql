-- One junction row per sublabel listed by a kept label document.
WITH kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect')
SELECT origin_label_id, e.Zid AS sub_id
FROM (SELECT id AS origin_label_id, UNNEST(sublabels.label) AS e FROM kept)
