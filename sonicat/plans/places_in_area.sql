-- The 12 places of area 222 last by address (NULL last), ties by place id.
WITH p AS (
  SELECT place_id, NULLIF(place_name, '\N') AS place_name, NULLIF(address, '\N') AS address,
         CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS area_id
  FROM place_dump)
SELECT r.area_id AS a_id, NULLIF(r.area_name, '\N') AS area, p.place_id AS p_id, p.place_name AS place, p.address
FROM area_dump r RIGHT JOIN p ON p.area_id = r.area_id
WHERE r.area_id = 222
ORDER BY p.address DESC NULLS LAST, p.place_id
LIMIT 12
