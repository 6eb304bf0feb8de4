-- Per UTC date: concluded-session count, total, extremes and lower median of lengths.
WITH s AS (
  SELECT DISTINCT event_id, CAST(timezone('UTC', created_at_timestamp) AS DATE) AS session_date,
         CAST(event_prop_session_length AS DECIMAL(38, 9)) AS len
  FROM app_events
  WHERE event_name = 'Session Concluded' AND event_prop_session_length IS NOT NULL
)
SELECT session_date, CAST(COUNT(*) AS BIGINT) AS sessions,
  CAST(SUM(len) AS DECIMAL(38, 9)) AS total_seconds,
  CAST(MIN(len) AS DECIMAL(38, 9)) AS min_seconds,
  CAST(MAX(len) AS DECIMAL(38, 9)) AS max_seconds,
  CAST(list_sort(list(len) FILTER (WHERE len IS NOT NULL))[CAST(ceil(COUNT(len) * 0.5) AS INTEGER)] AS DECIMAL(38, 9)) AS median_seconds
FROM s GROUP BY session_date
