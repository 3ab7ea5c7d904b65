WITH docs AS (
  SELECT 'artist' AS entity, id, name.Val AS n, urls.url AS urls FROM artist_docs
  WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'
  UNION ALL
  SELECT 'label', id, name.Val, urls.url FROM label_docs
  WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
listed AS (SELECT entity, id, u.Val AS url FROM (SELECT entity, id, unnest(urls) AS u FROM docs) WHERE u.Val IS NOT NULL),
flat AS (
  SELECT 'artist' AS entity, artist_id AS flat_id, artist_name AS n FROM artist_dump WHERE artist_name <> '\N'
  UNION ALL
  SELECT 'label', label_id, label_name FROM label_dump WHERE label_name <> '\N')
SELECT DISTINCT f.entity, f.flat_id, d.id AS nested_id, l.url, u.url_id
FROM flat f
JOIN docs d ON f.entity = d.entity AND f.n = d.n
LEFT JOIN listed l ON l.entity = d.entity AND l.id = d.id
LEFT JOIN url_dump u ON u.link = l.url AND u.link <> '\N'
