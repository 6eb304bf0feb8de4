-- Per date: daily active users and distinct users active in the trailing 30 days, as a
-- range join of every date against the user-days of its window.
WITH ud AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', created_at_timestamp) AS DATE) AS d
  FROM app_events
  WHERE user_id IS NOT NULL AND event_name IN ('Session Concluded', 'App Launched',
    'HOME_TAB_SCREEN_VIEW', 'JOB_LIST_SCREEN_VIEW', 'PREMIUM_BUTTON_CLICK',
    'NAVIGATION_BAR_LWT_BUTTON_CLICK', 'PROFILE_TAB_SCREEN_VIEW', 'WALLET_SCREEN_VIEW',
    'LWTS_SCREEN_TAB_ITEM')
),
kept AS (SELECT * FROM ud WHERE d <= DATE '2024-06-30'),
spine AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT MIN(d) FROM kept) AS TIMESTAMP),
                                     TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS activity_date
)
SELECT
  s.activity_date,
  CAST(COUNT(DISTINCT CASE WHEN k.d = s.activity_date THEN k.user_id END) AS BIGINT) AS dau,
  CAST(COUNT(DISTINCT k.user_id) AS BIGINT) AS mau
FROM spine s
LEFT JOIN kept k ON k.d BETWEEN s.activity_date - 29 AND s.activity_date
GROUP BY s.activity_date
