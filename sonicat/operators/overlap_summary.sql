-- Rows per overlap class of artists, labels and shared URLs, with an 'All' row per source.
WITH ka AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'), kl AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
n AS (SELECT realname.Val AS name FROM ka WHERE len(groups.name) > 0),
nn AS (
  SELECT name.Val AS name FROM kl
  UNION ALL
  SELECT DISTINCT parentLabel.Val FROM kl
  WHERE parentLabel.Val IS NOT NULL AND (parentLabel.Zid IS NULL OR parentLabel.Zid NOT IN (SELECT id FROM kl))),
u AS (SELECT url_id, NULLIF(link, '\N') AS link FROM url_dump),
au AS (SELECT DISTINCT id, e.Val AS url FROM (SELECT id, UNNEST(urls.url) AS e FROM ka WHERE len(groups.name) > 0)),
lu AS (SELECT DISTINCT id, e.Val AS url FROM (SELECT id, UNNEST(urls.url) AS e FROM kl)),
su AS (
  SELECT DISTINCT u.link AS url, u.url_id AS flat_id, au.id AS nested_id, 'Artist' AS url_type FROM au JOIN u ON u.link = au.url
  UNION ALL
  SELECT DISTINCT u.link, u.url_id, lu.id, 'Label' FROM lu JOIN u ON u.link = lu.url),
ca AS (
SELECT DISTINCT name AS artist_name, 'Shared Artists' AS domain FROM (SELECT NULLIF(artist_name, '\N') AS name FROM artist_dump) f WHERE name IN (SELECT name FROM n)
UNION ALL
SELECT DISTINCT name, 'First Catalogue Artists Only' FROM (SELECT NULLIF(artist_name, '\N') AS name FROM artist_dump) f WHERE name IS NULL OR name NOT IN (SELECT name FROM n WHERE name IS NOT NULL)
UNION ALL
SELECT DISTINCT name, 'Second Catalogue Artists Only' FROM n WHERE name IS NULL OR name NOT IN (SELECT name FROM (SELECT NULLIF(artist_name, '\N') AS name FROM artist_dump) f WHERE name IS NOT NULL)),
cl AS (
SELECT DISTINCT name AS label_name, 'Shared Labels' AS domain FROM (SELECT NULLIF(label_name, '\N') AS name FROM label_dump) f WHERE name IN (SELECT name FROM nn)
UNION ALL
SELECT DISTINCT name, 'First Catalogue Labels Only' FROM (SELECT NULLIF(label_name, '\N') AS name FROM label_dump) f WHERE name IS NULL OR name NOT IN (SELECT name FROM nn WHERE name IS NOT NULL)
UNION ALL
SELECT DISTINCT name, 'Second Catalogue Labels Only' FROM nn WHERE name IS NULL OR name NOT IN (SELECT name FROM (SELECT NULLIF(label_name, '\N') AS name FROM label_dump) f WHERE name IS NOT NULL)),
s AS (
  SELECT 'artists' AS source, domain FROM ca
  UNION ALL SELECT 'labels', domain FROM cl
  UNION ALL SELECT 'urls', url_type FROM su)
SELECT source, domain, COUNT(*) AS n_rows FROM s GROUP BY source, domain
UNION ALL
SELECT src.source, 'All', COUNT(s.source)
FROM (VALUES ('artists'), ('labels'), ('urls')) AS src(source) LEFT JOIN s ON s.source = src.source
GROUP BY src.source
