-- Live creators active before but not in the 30 days ending 2024-06-30.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, event_name, created_at_timestamp, event_prop_session_length
  FROM app_events WHERE event_name IN ('Session Concluded', 'App Launched', 'HOME_TAB_SCREEN_VIEW', 'JOB_LIST_SCREEN_VIEW',
    'PREMIUM_BUTTON_CLICK', 'NAVIGATION_BAR_LWT_BUTTON_CLICK', 'PROFILE_TAB_SCREEN_VIEW',
    'WALLET_SCREEN_VIEW', 'LWTS_SCREEN_TAB_ITEM')
),
members AS (
  SELECT id FROM users WHERE role_id IN (1, 3) AND deleted_at IS NULL AND is_test IS NOT TRUE
),
daily AS (
  SELECT m.id AS user_id, CAST(timezone('UTC', ev.created_at_timestamp) AS DATE) AS activity_date,
    COUNT(*) AS events,
    COUNT(*) FILTER (WHERE ev.event_name = 'Session Concluded') AS sessions,
    SUM(CAST(ev.event_prop_session_length AS DECIMAL(38, 9))) AS session_length
  FROM ev JOIN members m ON m.id = TRY_CAST(ev.user_id AS DECIMAL(38, 9))
  GROUP BY m.id, CAST(timezone('UTC', ev.created_at_timestamp) AS DATE)
)
SELECT user_id, MAX(activity_date) AS last_active_date,
  CAST(DATE '2024-06-30' - MAX(activity_date) AS INTEGER) AS idle_days,
  CAST(COUNT(*) AS BIGINT) AS active_days_total
FROM daily WHERE activity_date <= DATE '2024-06-30'
GROUP BY user_id HAVING MAX(activity_date) < DATE '2024-06-30' - 29
