-- Language names used by more than 10000 releases, most used first.
WITH r AS (SELECT CASE WHEN regexp_full_match(language, '-?[0-9]+') THEN TRY_CAST(language AS BIGINT) END AS language FROM release_dump),
l AS (SELECT DISTINCT code_id, NULLIF(code_name, '\N') AS code_name FROM code_dump WHERE code_table = 'language')
SELECT l.code_name AS ReleaseLanguage, COUNT(*) AS NumRels
FROM r JOIN l ON r.language = l.code_id
GROUP BY l.code_name
HAVING COUNT(*) > 10000
ORDER BY NumRels DESC, ReleaseLanguage
