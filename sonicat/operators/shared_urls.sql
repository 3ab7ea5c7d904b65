-- Flat URLs joined to the kept nested artists (with a group) and labels listing the same link.
WITH ka AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'), kl AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
u AS (SELECT url_id, NULLIF(link, '\N') AS link FROM url_dump),
au AS (SELECT DISTINCT id, e.Val AS url FROM (SELECT id, UNNEST(urls.url) AS e FROM ka WHERE len(groups.name) > 0)),
lu AS (SELECT DISTINCT id, e.Val AS url FROM (SELECT id, UNNEST(urls.url) AS e FROM kl)),
su AS (
  SELECT DISTINCT u.link AS url, u.url_id AS flat_id, au.id AS nested_id, 'Artist' AS url_type FROM au JOIN u ON u.link = au.url
  UNION ALL
  SELECT DISTINCT u.link, u.url_id, lu.id, 'Label' FROM lu JOIN u ON u.link = lu.url)
SELECT * FROM su
