-- Per UTC date: distinct active users and distinct activity events.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, CAST(timezone('UTC', created_at_timestamp) AS DATE) AS d
  FROM app_events WHERE user_id IS NOT NULL AND event_name IN ('Session Concluded', 'App Launched', 'HOME_TAB_SCREEN_VIEW', 'JOB_LIST_SCREEN_VIEW',
    'PREMIUM_BUTTON_CLICK', 'NAVIGATION_BAR_LWT_BUTTON_CLICK', 'PROFILE_TAB_SCREEN_VIEW',
    'WALLET_SCREEN_VIEW', 'LWTS_SCREEN_TAB_ITEM')
)
SELECT d AS activity_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
  CAST(COUNT(*) AS BIGINT) AS events
FROM ev GROUP BY d
