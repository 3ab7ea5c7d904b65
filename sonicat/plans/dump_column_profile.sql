-- Figures of every dump column. Missing cells are read as the two characters \N.
WITH cells AS (
  SELECT 'area_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM area_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'artist_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM artist_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'label_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM label_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'place_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM place_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'recording_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM recording_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'release_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM release_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'release_group_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM release_group_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'event_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM event_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'url_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM url_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'work_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM work_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'code_dump' AS table_name, column_name, NULLIF(v, '\N') AS v FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM code_dump) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
counted AS (SELECT table_name, column_name, v, count(*) AS n FROM cells GROUP BY ALL),
top AS (
  SELECT table_name, column_name, v, n FROM counted WHERE v IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, v) = 1)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(c.v) AS n_missing, count(*) FILTER (c.v = '') AS n_empty,
       count(DISTINCT c.v) AS n_distinct, count(*) FILTER (regexp_full_match(c.v, '-?[0-9]+')) AS n_integer,
       max(length(c.v)) AS max_length, any_value(top.v) AS top_value, coalesce(any_value(top.n), 0) AS top_count
FROM cells c LEFT JOIN top USING (table_name, column_name)
GROUP BY table_name, column_name
