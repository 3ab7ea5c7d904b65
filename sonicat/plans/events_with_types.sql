-- Distinct pairs of event name and event type name.
WITH e AS (SELECT NULLIF(event_name, '\N') AS event_name, CASE WHEN regexp_full_match(event_type, '-?[0-9]+') THEN TRY_CAST(event_type AS BIGINT) END AS event_type FROM event_dump),
t AS (SELECT DISTINCT code_id, NULLIF(code_name, '\N') AS code_name FROM code_dump WHERE code_table = 'event_type')
SELECT DISTINCT e.event_name, t.code_name AS type FROM e JOIN t ON e.event_type = t.code_id
