-- Distinct active users and active user-days per Sunday-start week, up to 2024-06-30.
WITH ud AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', created_at_timestamp) AS DATE) AS d
  FROM app_events
  WHERE user_id IS NOT NULL AND event_name IN ('Session Concluded', 'App Launched', 'HOME_TAB_SCREEN_VIEW', 'JOB_LIST_SCREEN_VIEW',
    'PREMIUM_BUTTON_CLICK', 'NAVIGATION_BAR_LWT_BUTTON_CLICK', 'PROFILE_TAB_SCREEN_VIEW',
    'WALLET_SCREEN_VIEW', 'LWTS_SCREEN_TAB_ITEM')
),
kept AS (SELECT * FROM ud WHERE d <= DATE '2024-06-30')
SELECT d - CAST(dayofweek(d) AS INTEGER) AS week_start,
  CAST(COUNT(DISTINCT user_id) AS BIGINT) AS wau,
  CAST(COUNT(*) AS BIGINT) AS active_days
FROM kept GROUP BY d - CAST(dayofweek(d) AS INTEGER)
