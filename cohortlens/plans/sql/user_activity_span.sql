-- Per known user: first and last activity date, active days, events.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, CAST(timezone('UTC', created_at_timestamp) AS DATE) AS d
  FROM app_events WHERE event_name IN ('Session Concluded', 'App Launched', 'HOME_TAB_SCREEN_VIEW', 'JOB_LIST_SCREEN_VIEW',
    'PREMIUM_BUTTON_CLICK', 'NAVIGATION_BAR_LWT_BUTTON_CLICK', 'PROFILE_TAB_SCREEN_VIEW',
    'WALLET_SCREEN_VIEW', 'LWTS_SCREEN_TAB_ITEM')
)
SELECT u.id AS user_id, MIN(ev.d) AS first_active_date, MAX(ev.d) AS last_active_date,
  CAST(COUNT(DISTINCT ev.d) AS BIGINT) AS active_days, CAST(COUNT(*) AS BIGINT) AS events,
  CAST(MIN(ev.d) - CAST(timezone('UTC', u.created_at) AS DATE) AS INTEGER) AS days_after_registration_first
FROM ev JOIN users u ON u.id = TRY_CAST(ev.user_id AS DECIMAL(38, 9))
GROUP BY u.id, u.created_at
