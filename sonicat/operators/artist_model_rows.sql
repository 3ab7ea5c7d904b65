-- Artist rows without their surrogate key: one per kept document and group, with the real name.
WITH kept AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect')
SELECT id, g.Zid AS band_id, name, profile
FROM (SELECT id, UNNEST(groups.name) AS g, realname.Val AS name, profile.Val AS profile FROM kept)
