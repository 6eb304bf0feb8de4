-- Activity events and distinct users by UTC weekday (1 = Sunday) and hour.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, timezone('UTC', created_at_timestamp) AS t
  FROM app_events WHERE event_name IN ('Session Concluded', 'App Launched', 'HOME_TAB_SCREEN_VIEW', 'JOB_LIST_SCREEN_VIEW',
    'PREMIUM_BUTTON_CLICK', 'NAVIGATION_BAR_LWT_BUTTON_CLICK', 'PROFILE_TAB_SCREEN_VIEW',
    'WALLET_SCREEN_VIEW', 'LWTS_SCREEN_TAB_ITEM')
)
SELECT CAST(dayofweek(t) + 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
  CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM ev GROUP BY dayofweek(t), hour(t)
