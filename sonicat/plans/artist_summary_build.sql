WITH r AS (
  SELECT CASE WHEN regexp_full_match(artist_id, '-?[0-9]+') THEN TRY_CAST(artist_id AS BIGINT) END AS a, length AS len
  FROM recording_dump
  QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY NULLIF(last_updated, '\N')::TIMESTAMPTZ DESC NULLS LAST) = 1),
rec AS (
  SELECT a, count(*) AS n,
         avg(CASE WHEN regexp_full_match(len, '-?[0-9]+') THEN TRY_CAST(len AS BIGINT) END) AS mean_length
  FROM r GROUP BY a),
rel AS (
  SELECT TRY_CAST(artist_id AS BIGINT) AS a, count(*) AS n,
         count(DISTINCT CASE WHEN regexp_full_match(language, '-?[0-9]+') THEN TRY_CAST(language AS BIGINT) END) AS langs
  FROM release_dump WHERE regexp_full_match(artist_id, '-?[0-9]+') GROUP BY 1),
grp AS (
  SELECT TRY_CAST(artist_id AS BIGINT) AS a, count(*) AS n,
         count(*) FILTER (regexp_full_match(rel_gr_type, '-?[0-9]+') AND TRY_CAST(rel_gr_type AS BIGINT) = 1) AS albums
  FROM release_group_dump WHERE regexp_full_match(artist_id, '-?[0-9]+') GROUP BY 1),
code AS (SELECT DISTINCT code_table, code_id, NULLIF(code_name, '\N') AS code_name FROM code_dump),
art AS (
  SELECT artist_id, NULLIF(artist_name, '\N') AS artist_name,
         CASE WHEN regexp_full_match(artist_type, '-?[0-9]+') THEN TRY_CAST(artist_type AS BIGINT) END AS t,
         CASE WHEN regexp_full_match(gender, '-?[0-9]+') THEN TRY_CAST(gender AS BIGINT) END AS g,
         CASE WHEN regexp_full_match(area_id, '-?[0-9]+') THEN TRY_CAST(area_id AS BIGINT) END AS area
  FROM artist_dump)
SELECT art.artist_id, art.artist_name, ct.code_name AS type_name, cg.code_name AS gender_name,
       NULLIF(area_dump.area_name, '\N') AS area_name, coalesce(rec.n, 0) AS n_recordings, rec.mean_length,
       coalesce(rel.n, 0) AS n_releases, coalesce(rel.langs, 0) AS n_languages,
       coalesce(grp.n, 0) AS n_release_groups, coalesce(grp.albums, 0) AS n_albums
FROM art
LEFT JOIN code ct ON ct.code_table = 'artist_type' AND ct.code_id = t
LEFT JOIN code cg ON cg.code_table = 'gender' AND cg.code_id = g
LEFT JOIN area_dump ON area_dump.area_id = area
LEFT JOIN rec ON rec.a = art.artist_id
LEFT JOIN rel ON rel.a = art.artist_id
LEFT JOIN grp ON grp.a = art.artist_id
