-- Row counts of the six published report views, each computed by its own query.
SELECT 'v_ten_artist_cities' AS view_name, COUNT(*) AS n_rows FROM (
  WITH a AS (SELECT CASE WHEN regexp_full_match(begin_area_id, '-?[0-9]+') THEN TRY_CAST(begin_area_id AS BIGINT) END AS begin_area_id FROM artist_dump),
  r AS (SELECT area_id, NULLIF(area_name, '\N') AS area_name, CASE WHEN regexp_full_match(area_type, '-?[0-9]+') THEN TRY_CAST(area_type AS BIGINT) END AS area_type FROM area_dump)
  SELECT r.area_name AS StartCity, COUNT(*) AS NumArtists
  FROM a JOIN r ON a.begin_area_id = r.area_id
  WHERE r.area_type = 3
  GROUP BY r.area_name
  ORDER BY NumArtists DESC, StartCity
  LIMIT 10
)
UNION ALL
SELECT 'v_artist_genders' AS view_name, COUNT(*) AS n_rows FROM (
  WITH a AS (SELECT CASE WHEN regexp_full_match(gender, '-?[0-9]+') THEN TRY_CAST(gender AS BIGINT) END AS gender FROM artist_dump),
  g AS (SELECT DISTINCT code_id, NULLIF(code_name, '\N') AS code_name FROM code_dump WHERE code_table = 'gender')
  SELECT COUNT(*) AS Counts, g.code_name AS Type FROM a JOIN g ON a.gender = g.code_id GROUP BY g.code_id, g.code_name
  UNION ALL
  SELECT COUNT(*) AS Counts, 'nulls' AS Type FROM a WHERE a.gender IS NULL
)
UNION ALL
SELECT 'v_most_recording_artists' AS view_name, COUNT(*) AS n_rows FROM (
  WITH r AS (
    SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id
    FROM recording_dump),
  c AS (SELECT artist_id, COUNT(*) AS num_recs FROM r WHERE artist_id IS NOT NULL GROUP BY artist_id)
  SELECT NULLIF(a.artist_name, '\N') AS artist_name, c.num_recs
  FROM c JOIN artist_dump a ON a.artist_id = c.artist_id
  WHERE c.artist_id != 1 AND c.artist_id != 2
  ORDER BY c.num_recs DESC, c.artist_id
  LIMIT 10
)
UNION ALL
SELECT 'v_classified_artists' AS view_name, COUNT(*) AS n_rows FROM (
  WITH ka AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
  n AS (SELECT realname.Val AS name FROM ka WHERE len(groups.name) > 0)
  SELECT DISTINCT name AS artist_name, 'Shared Artists' AS domain FROM (SELECT NULLIF(artist_name, '\N') AS name FROM artist_dump) f WHERE name IN (SELECT name FROM n)
  UNION ALL
  SELECT DISTINCT name, 'First Catalogue Artists Only' FROM (SELECT NULLIF(artist_name, '\N') AS name FROM artist_dump) f WHERE name IS NULL OR name NOT IN (SELECT name FROM n WHERE name IS NOT NULL)
  UNION ALL
  SELECT DISTINCT name, 'Second Catalogue Artists Only' FROM n WHERE name IS NULL OR name NOT IN (SELECT name FROM (SELECT NULLIF(artist_name, '\N') AS name FROM artist_dump) f WHERE name IS NOT NULL)
)
UNION ALL
SELECT 'v_shared_urls' AS view_name, COUNT(*) AS n_rows FROM (
  WITH ka AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'), kl AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
  u AS (SELECT url_id, NULLIF(link, '\N') AS link FROM url_dump),
  au AS (SELECT DISTINCT id, e.Val AS url FROM (SELECT id, UNNEST(urls.url) AS e FROM ka WHERE len(groups.name) > 0)),
  lu AS (SELECT DISTINCT id, e.Val AS url FROM (SELECT id, UNNEST(urls.url) AS e FROM kl)),
  su AS (
    SELECT DISTINCT u.link AS url, u.url_id AS flat_id, au.id AS nested_id, 'Artist' AS url_type FROM au JOIN u ON u.link = au.url
    UNION ALL
    SELECT DISTINCT u.link, u.url_id, lu.id, 'Label' FROM lu JOIN u ON u.link = lu.url)
  SELECT * FROM su
)
UNION ALL
SELECT 'v_classified_labels' AS view_name, COUNT(*) AS n_rows FROM (
  WITH kl AS (SELECT DISTINCT * FROM label_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
  nn AS (
    SELECT name.Val AS name FROM kl
    UNION ALL
    SELECT DISTINCT parentLabel.Val FROM kl
    WHERE parentLabel.Val IS NOT NULL AND (parentLabel.Zid IS NULL OR parentLabel.Zid NOT IN (SELECT id FROM kl)))
  SELECT DISTINCT name AS label_name, 'Shared Labels' AS domain FROM (SELECT NULLIF(label_name, '\N') AS name FROM label_dump) f WHERE name IN (SELECT name FROM nn)
  UNION ALL
  SELECT DISTINCT name, 'First Catalogue Labels Only' FROM (SELECT NULLIF(label_name, '\N') AS name FROM label_dump) f WHERE name IS NULL OR name NOT IN (SELECT name FROM nn WHERE name IS NOT NULL)
  UNION ALL
  SELECT DISTINCT name, 'Second Catalogue Labels Only' FROM nn WHERE name IS NULL OR name NOT IN (SELECT name FROM (SELECT NULLIF(label_name, '\N') AS name FROM label_dump) f WHERE name IS NOT NULL)
)
