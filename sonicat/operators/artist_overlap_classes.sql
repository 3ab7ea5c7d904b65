-- Every distinct artist name classed as shared, flat only or nested only, with NOT IN.
WITH ka AS (SELECT DISTINCT * FROM artist_docs WHERE data_quality.Val IS DISTINCT FROM 'Entirely Incorrect'),
n AS (SELECT realname.Val AS name FROM ka WHERE len(groups.name) > 0)
SELECT DISTINCT name AS artist_name, 'Shared Artists' AS domain FROM (SELECT NULLIF(artist_name, '\N') AS name FROM artist_dump) f WHERE name IN (SELECT name FROM n)
UNION ALL
SELECT DISTINCT name, 'First Catalogue Artists Only' FROM (SELECT NULLIF(artist_name, '\N') AS name FROM artist_dump) f WHERE name IS NULL OR name NOT IN (SELECT name FROM n WHERE name IS NOT NULL)
UNION ALL
SELECT DISTINCT name, 'Second Catalogue Artists Only' FROM n WHERE name IS NULL OR name NOT IN (SELECT name FROM (SELECT NULLIF(artist_name, '\N') AS name FROM artist_dump) f WHERE name IS NOT NULL)
