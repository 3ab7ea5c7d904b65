-- Distinct places with names over 15 characters, with their area.
WITH p AS (SELECT NULLIF(place_name, '\N') AS place_name, CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS area_id FROM place_dump)
SELECT DISTINCT p.place_name AS Places, NULLIF(r.area_name, '\N') AS Areas, r.area_id
FROM p JOIN area_dump r ON p.area_id = r.area_id
WHERE length(p.place_name) > 15
