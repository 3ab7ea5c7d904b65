-- What belongs to every area, with the language that most releases of its artists have.
WITH code AS (SELECT DISTINCT code_table, code_id, NULLIF(code_name, '\N') AS code_name FROM code_dump),
art AS (
  SELECT artist_id, CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS area FROM artist_dump),
rec AS (
  SELECT artist_id AS a FROM recording_dump
  QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY NULLIF(last_updated, '\N')::TIMESTAMPTZ DESC NULLS LAST) = 1),
rel AS (
  SELECT area, CASE WHEN regexp_full_match(language, '-?[0-9]+') THEN TRY_CAST(language AS BIGINT) END AS lang
  FROM release_dump r JOIN art ON regexp_full_match(r.artist_id, '-?[0-9]+') AND TRY_CAST(r.artist_id AS BIGINT) = art.artist_id),
top AS (
  SELECT area, code_name FROM rel JOIN code ON code_table = 'language' AND code_id = lang GROUP BY area, code_id, code_name
  QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, code_id) = 1)
SELECT area_id, NULLIF(area_name, '\N') AS area_name, t.code_name AS type_name,
       (SELECT count(*) FROM art WHERE area = d.area_id) AS n_artists,
       (SELECT count(*) FROM label_dump WHERE regexp_full_match(label_area_id, '-?[0-9]+') AND TRY_CAST(label_area_id AS BIGINT) = d.area_id) AS n_labels,
       (SELECT count(*) FROM place_dump p WHERE regexp_full_match(p.area_id, '-?[0-9]+') AND TRY_CAST(p.area_id AS BIGINT) = d.area_id) AS n_places,
       (SELECT count(*) FROM rec JOIN art ON regexp_full_match(a, '-?[0-9]+') AND TRY_CAST(a AS BIGINT) = art.artist_id WHERE area = d.area_id) AS n_recordings,
       (SELECT count(*) FROM rel WHERE area = d.area_id) AS n_releases,
       top.code_name AS top_language
FROM area_dump d
LEFT JOIN code t ON t.code_table = 'area_type' AND regexp_full_match(area_type, '-?[0-9]+') AND t.code_id = TRY_CAST(area_type AS BIGINT)
LEFT JOIN top ON top.area = d.area_id
