-- Sessions per eligible and per retained creator by day since registration.
WITH r AS (
  WITH home AS (
    SELECT user_id, MAX(location_id) AS location_id
    FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
  ),
  members AS (
    SELECT
      u.id AS user_id,
      CASE
        WHEN p.followers BETWEEN 0 AND 9999 THEN 'Nano'
        WHEN p.followers BETWEEN 10000 AND 99999 THEN 'Micro'
        WHEN p.followers BETWEEN 100000 AND 499999 THEN 'Mid'
        WHEN p.followers BETWEEN 500000 AND 999999 THEN 'Macro'
        WHEN p.followers >= 1000000 THEN 'Mega'
        ELSE 'No Social Media verified'
      END AS tier,
      CASE WHEN l.city IN ('Miami', 'Miami Beach', 'Doral', 'Hialeah', 'Homestead', 'CoralGables')
           THEN 'Miami-Dade County' ELSE 'Other City' END AS cities,
      CAST(timezone('UTC', u.created_at) AS DATE) AS reg
    FROM users u
    LEFT JOIN profile_insights p ON p.id = u.instagram_user_insights_id
    LEFT JOIN home h ON h.user_id = u.id
    LEFT JOIN locations l ON l.id = h.location_id
    WHERE u.role_id IN (1, 3) AND u.deleted_at IS NULL AND u.is_test IS NOT TRUE
  ),
  spine AS (
    SELECT user_id, tier, cities, reg, CAST(n AS INTEGER) AS n, reg + CAST(n AS INTEGER) AS day
    FROM (SELECT *, unnest(generate_series(0, DATE '2024-06-30' - reg)) AS n
          FROM members WHERE reg <= DATE '2024-06-30')
  ),
  ev AS (
    SELECT DISTINCT event_id,
      TRY_CAST(user_id AS DECIMAL(38, 9)) AS uid,
      CAST(timezone('UTC', created_at_timestamp) AS DATE) AS d,
      event_name,
      CAST(event_prop_session_length AS DECIMAL(38, 9)) AS len
    FROM app_events
    WHERE event_name IN ('Session Concluded', 'App Launched', 'HOME_TAB_SCREEN_VIEW',
      'JOB_LIST_SCREEN_VIEW', 'PREMIUM_BUTTON_CLICK', 'NAVIGATION_BAR_LWT_BUTTON_CLICK',
      'PROFILE_TAB_SCREEN_VIEW', 'WALLET_SCREEN_VIEW', 'LWTS_SCREEN_TAB_ITEM')
  ),
  act AS (
    SELECT uid, d,
      SUM(CASE WHEN event_name = 'Session Concluded' THEN 1 ELSE 0 END) AS sessions,
      SUM(len) AS total_len
    FROM ev GROUP BY uid, d
  )
  SELECT
    s.reg AS registration_date,
    s.n AS days_since_registered,
    s.tier AS eligible_instagram_tier,
    s.cities AS eligible_cities,
    CAST(COUNT(DISTINCT a.uid) AS BIGINT) AS retained_users,
    CAST(COUNT(DISTINCT s.user_id) AS BIGINT) AS eligible_users,
    CAST(SUM(COALESCE(a.sessions, 0)) AS BIGINT) AS sessions_number_of_retained_users,
    CAST(SUM(COALESCE(a.total_len, 0)) AS DECIMAL(38, 9)) AS daily_time_of_retained_users
  FROM spine s
  LEFT JOIN act a ON a.uid = s.user_id AND a.d = s.day
  GROUP BY s.reg, s.n, s.tier, s.cities
)
SELECT days_since_registered, CAST(SUM(sessions_number_of_retained_users) AS BIGINT) AS sessions,
  CAST(SUM(eligible_users) AS BIGINT) AS eligible_users,
  CAST(SUM(retained_users) AS BIGINT) AS retained_users,
  CASE WHEN SUM(eligible_users) = 0 THEN NULL
       ELSE CAST(SUM(sessions_number_of_retained_users) AS DOUBLE) / SUM(eligible_users) END
    AS sessions_per_eligible_user,
  CASE WHEN SUM(retained_users) = 0 THEN NULL
       ELSE CAST(SUM(sessions_number_of_retained_users) AS DOUBLE) / SUM(retained_users) END
    AS sessions_per_retained_user
FROM r GROUP BY days_since_registered
