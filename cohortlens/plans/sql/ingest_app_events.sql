-- Typed events, one row per event id, without rows whose session length is malformed.
SELECT DISTINCT event_id, user_id, TRY_CAST(user_id AS DECIMAL(38, 9)) AS user_num, event_name,
  created_at_timestamp, CAST(timezone('UTC', created_at_timestamp) AS DATE) AS event_date,
  event_prop_lwt_id, TRY_CAST(event_prop_lwt_id AS DECIMAL(38, 9)) AS lwt_num,
  event_prop_creator_id, TRY_CAST(event_prop_creator_id AS DECIMAL(38, 9)) AS creator_num,
  CAST(event_prop_session_length AS DECIMAL(38, 9)) AS session_seconds
FROM app_events
WHERE event_prop_session_length IS NULL
   OR regexp_full_match(event_prop_session_length, '[+-]?[0-9]+([.][0-9]+)?')
