-- Event start times as seconds since midnight: H:MM, HH:MM or HH:MM:SS, else NULL.
SELECT event_id,
  CASE
    WHEN regexp_full_match(start_time, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]')
      THEN CAST(split_part(start_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(start_time, ':', 2) AS INTEGER) * 60
    WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(start_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(start_time, ':', 2) AS INTEGER) * 60
           + CAST(split_part(start_time, ':', 3) AS INTEGER)
  END AS start_seconds
FROM event_dump
