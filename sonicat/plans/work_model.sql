SELECT work_id, NULLIF(work_name, '\N') AS work_name,
       CASE WHEN regexp_full_match(work_type, '-?[0-9]+') THEN TRY_CAST(work_type AS BIGINT) END AS work_type,
       NULLIF(comment, '\N') AS comment
FROM work_dump
