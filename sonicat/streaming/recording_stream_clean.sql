-- Distinct recording rows (exact copies once), cleaned, last_updated as a UTC timestamp.
SELECT DISTINCT rec_id, NULLIF(rec_name, '\N') AS rec_name, CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS artist_id, CASE WHEN regexp_full_match(length, '-?[0-9]+') THEN TRY_CAST(length AS BIGINT) END AS length,
       NULLIF(comment, '\N') AS comment, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\+00') THEN TRY_STRPTIME(substr(last_updated, 1, 26), '%Y-%m-%d %H:%M:%S.%f') END AS last_updated
FROM recording_dump
