-- Per live creator and UTC day: activity events, concluded sessions and summed length.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, event_name, created_at_timestamp, event_prop_session_length
  FROM app_events
  WHERE event_name IN ('Session Concluded', 'App Launched', 'HOME_TAB_SCREEN_VIEW',
    'JOB_LIST_SCREEN_VIEW', 'PREMIUM_BUTTON_CLICK', 'NAVIGATION_BAR_LWT_BUTTON_CLICK',
    'PROFILE_TAB_SCREEN_VIEW', 'WALLET_SCREEN_VIEW', 'LWTS_SCREEN_TAB_ITEM')
),
members AS (
  SELECT id FROM users WHERE role_id IN (1, 3) AND deleted_at IS NULL AND is_test IS NOT TRUE
)
SELECT
  m.id AS user_id,
  CAST(timezone('UTC', ev.created_at_timestamp) AS DATE) AS activity_date,
  CAST(COUNT(*) AS BIGINT) AS events,
  CAST(COUNT(*) FILTER (WHERE ev.event_name = 'Session Concluded') AS BIGINT) AS sessions,
  CAST(SUM(CAST(ev.event_prop_session_length AS DECIMAL(38, 9))) AS DECIMAL(38, 9)) AS session_length
FROM ev JOIN members m ON m.id = TRY_CAST(ev.user_id AS DECIMAL(38, 9))
GROUP BY m.id, CAST(timezone('UTC', ev.created_at_timestamp) AS DATE)
