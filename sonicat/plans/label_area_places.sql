WITH l AS (
  SELECT label_id, NULLIF(label_name, '\N') AS label_name,
         CASE WHEN regexp_full_match(label_area_id, '-?[0-9]+') THEN TRY_CAST(label_area_id AS BIGINT) END AS l_area,
         NULLIF(comment, '\N') AS l_comment
  FROM label_dump),
p AS (
  SELECT place_id, NULLIF(place_name, '\N') AS place_name,
         CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS p_area
  FROM place_dump)
SELECT label_id, label_name, l_area, l_comment, place_id, place_name, p_area
FROM l LEFT JOIN p ON l_area = p_area
WHERE l_comment IS NOT NULL
