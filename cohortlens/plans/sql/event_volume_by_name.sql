-- Per UTC date and exact event name: distinct events, raw rows, users, user-less events.
WITH per_event AS (
  SELECT CAST(timezone('UTC', created_at_timestamp) AS DATE) AS event_date, event_name, event_id,
         user_id, COUNT(*) AS copies
  FROM app_events
  GROUP BY CAST(timezone('UTC', created_at_timestamp) AS DATE), event_name, event_id, user_id
)
SELECT event_date, event_name,
  CAST(COUNT(*) AS BIGINT) AS events,
  CAST(SUM(copies) AS BIGINT) AS raw_rows,
  CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
  CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_users
FROM per_event GROUP BY event_date, event_name
