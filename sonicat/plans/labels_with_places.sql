-- Labels with a comment, left-joined to the places whose area id text equals the label's.
WITH l AS (
  SELECT NULLIF(label_area_id, '\N') AS label_area_id, NULLIF(label_name, '\N') AS label_name,
         NULLIF(comment, '\N') AS comment
  FROM label_dump),
p AS (
  SELECT NULLIF(area_id, '\N') AS area_id, NULLIF(place_name, '\N') AS place_name FROM place_dump)
SELECT p.area_id AS p_area, p.place_name, l.label_area_id AS l_area, l.label_name, l.comment AS l_comment
FROM l LEFT JOIN p ON l.label_area_id = p.area_id
WHERE l.comment IS NOT NULL
