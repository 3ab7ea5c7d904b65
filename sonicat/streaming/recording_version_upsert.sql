-- The latest cleaned row of every recording id; NULL last_updated loses.
WITH c AS (
  SELECT rec_id, NULLIF(rec_name, '\N') AS rec_name, CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id, CASE WHEN regexp_full_match(length, '-?[0-9]+') THEN TRY_CAST(length AS BIGINT) END AS length,
         NULLIF(comment, '\N') AS comment, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\+00') THEN TRY_STRPTIME(substr(last_updated, 1, 26), '%Y-%m-%d %H:%M:%S.%f') END AS last_updated
  FROM recording_dump),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY rec_id ORDER BY last_updated DESC NULLS LAST, rec_name DESC NULLS LAST,
                                 artist_id DESC NULLS LAST, length DESC NULLS LAST, comment DESC NULLS LAST) AS rn
  FROM c)
SELECT rec_id, rec_name, artist_id, length, comment, last_updated FROM r WHERE rn = 1
