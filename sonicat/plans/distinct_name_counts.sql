-- Exact distinct non-NULL names and links per source, the figures the estimates approximate.
SELECT 'flat_artist' AS source, COUNT(DISTINCT NULLIF(artist_name, '\N')) AS n FROM artist_dump
UNION ALL SELECT 'flat_label', COUNT(DISTINCT NULLIF(label_name, '\N')) FROM label_dump
UNION ALL SELECT 'flat_url', COUNT(DISTINCT NULLIF(link, '\N')) FROM url_dump
UNION ALL SELECT 'nested_artist', COUNT(DISTINCT name.Val) FROM artist_docs
UNION ALL SELECT 'nested_label', COUNT(DISTINCT name.Val) FROM label_docs
UNION ALL SELECT 'nested_url', COUNT(DISTINCT u) FROM (
  SELECT UNNEST(urls.url).Val AS u FROM artist_docs UNION ALL SELECT UNNEST(urls.url).Val FROM label_docs)
