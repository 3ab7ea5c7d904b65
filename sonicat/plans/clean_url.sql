-- Typed URL rows: sentinel to NULL, integers parsed (junk to NULL), flags t/f.
SELECT
  url_id,
  NULLIF(link, '\N') AS link
FROM url_dump
