-- Every label tied for the longest end-minus-begin year span.
WITH l AS (
  SELECT NULLIF(label_name, '\N') AS label_name, CASE WHEN regexp_full_match(begin_year, '-?[0-9]+') THEN TRY_CAST(begin_year AS BIGINT) END AS begin_year, CASE WHEN regexp_full_match(end_year, '-?[0-9]+') THEN TRY_CAST(end_year AS BIGINT) END AS end_year
  FROM label_dump)
SELECT label_name, begin_year, end_year, end_year - begin_year AS duration
FROM l
WHERE end_year - begin_year = (SELECT MAX(end_year - begin_year) FROM l)
