-- One Label row per kept label document (not flagged entirely incorrect, repeats once).
WITH kept AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect')
SELECT id AS label_id, contactinfo.Val AS label_contact, parentLabel.Val AS par_name, parentLabel.Zid AS par_id,
       name.Val AS label_name, profile.Val AS label_profile
FROM kept
