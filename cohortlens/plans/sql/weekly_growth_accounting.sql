-- Users of each complete week by whether they were active the week before or any time earlier.
WITH a AS (
  SELECT DISTINCT user_id, d - CAST(dayofweek(d) AS INTEGER) AS w
  FROM (SELECT user_id, CAST(timezone('UTC', created_at_timestamp) AS DATE) AS d FROM app_events
        WHERE user_id IS NOT NULL AND event_name IN ('Session Concluded', 'App Launched', 'HOME_TAB_SCREEN_VIEW', 'JOB_LIST_SCREEN_VIEW',
    'PREMIUM_BUTTON_CLICK', 'NAVIGATION_BAR_LWT_BUTTON_CLICK', 'PROFILE_TAB_SCREEN_VIEW',
    'WALLET_SCREEN_VIEW', 'LWTS_SCREEN_TAB_ITEM'))
  WHERE d <= DATE '2024-06-30'
),
weeks AS (
  SELECT CAST(unnest(generate_series(MIN(w), DATE '2024-06-24', INTERVAL 7 DAY)) AS DATE) AS w FROM a
),
counts AS (
  SELECT weeks.w AS week_start,
    (SELECT COUNT(*) FROM a WHERE a.w = weeks.w) AS active_users,
    (SELECT COUNT(*) FROM a WHERE a.w = weeks.w AND NOT EXISTS (
       SELECT 1 FROM a e WHERE e.user_id = a.user_id AND e.w < a.w)) AS new_users,
    (SELECT COUNT(*) FROM a WHERE a.w = weeks.w AND EXISTS (
       SELECT 1 FROM a e WHERE e.user_id = a.user_id AND e.w = a.w - 7)) AS retained_users,
    (SELECT COUNT(*) FROM a WHERE a.w = weeks.w - 7 AND NOT EXISTS (
       SELECT 1 FROM a e WHERE e.user_id = a.user_id AND e.w = a.w + 7)) AS lost_users
  FROM weeks
)
SELECT week_start, active_users, new_users, retained_users,
  active_users - new_users - retained_users AS returned_users, lost_users,
  CASE WHEN lost_users > 0 THEN CAST(active_users - retained_users AS DOUBLE) / lost_users END AS growth_ratio
FROM counts
