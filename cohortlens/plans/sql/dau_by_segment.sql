-- Daily active live creators, sessions and session time per tier and metro bucket.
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
),
home AS (
  SELECT user_id, MAX(location_id) AS location_id
  FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
),
seg AS (
  SELECT
    u.id AS user_id, u.role_id,
    CASE WHEN u.role_id = 2 THEN 'brand' WHEN u.role_id IN (1, 3) THEN 'creator' END AS role_type,
    CAST(timezone('UTC', u.created_at) AS DATE) AS registration_date,
    (u.deleted_at IS NULL AND u.is_test IS NOT TRUE) AS is_live,
    CASE
      WHEN p.followers BETWEEN 0 AND 9999 THEN 'Nano'
      WHEN p.followers BETWEEN 10000 AND 99999 THEN 'Micro'
      WHEN p.followers BETWEEN 100000 AND 499999 THEN 'Mid'
      WHEN p.followers BETWEEN 500000 AND 999999 THEN 'Macro'
      WHEN p.followers >= 1000000 THEN 'Mega'
      ELSE 'No Social Media verified'
    END AS instagram_tier,
    CASE WHEN l.city IN ('Miami', 'Miami Beach', 'Doral', 'Hialeah', 'Homestead', 'CoralGables') THEN 'Miami-Dade County' ELSE 'Other City' END AS cities
  FROM users u
  LEFT JOIN profile_insights p ON p.id = u.instagram_user_insights_id
  LEFT JOIN home h ON h.user_id = u.id
  LEFT JOIN locations l ON l.id = h.location_id
)
SELECT d.activity_date, s.instagram_tier, s.cities,
  CAST(COUNT(*) AS BIGINT) AS active_users, CAST(SUM(d.sessions) AS BIGINT) AS sessions,
  CAST(COALESCE(SUM(d.session_length), 0) AS DECIMAL(38, 9)) AS session_length
FROM daily d JOIN seg s ON s.user_id = d.user_id
GROUP BY d.activity_date, s.instagram_tier, s.cities
