WITH kept AS (
  SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
recorded AS (
  SELECT id, name.Val AS v, 1 AS place FROM kept
  UNION ALL SELECT id, realname.Val, 2 FROM kept
  UNION ALL SELECT id, u.n.Val, 3 FROM (SELECT id, unnest(namevariations.name) AS n FROM kept) u
  UNION ALL SELECT id, u.n.Val, 4 FROM (SELECT id, unnest(aliases.name) AS n FROM kept) u),
nested AS (SELECT id, place, lower(trim(regexp_replace(v, '[ \t\r\n]+', ' ', 'g'))) AS n FROM recorded),
flat AS (
  SELECT artist_id, lower(trim(regexp_replace(v, '[ \t\r\n]+', ' ', 'g'))) AS n
  FROM (SELECT artist_id, artist_name AS v FROM artist_dump UNION SELECT artist_id, sort_name FROM artist_dump)
  WHERE v <> '\N')
SELECT artist_id, id AS nested_id, bool_or(place = 1) AS by_name, bool_or(place = 2) AS by_realname,
       bool_or(place = 3) AS by_variation, bool_or(place = 4) AS by_alias
FROM flat JOIN nested USING (n)
WHERE n <> ''
GROUP BY artist_id, id
