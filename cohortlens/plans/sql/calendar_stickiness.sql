-- Per date: daily active users, active users of the calendar month up to as_of, and ratio.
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
),
dau AS (SELECT d, COUNT(*) AS dau FROM kept GROUP BY d),
mau AS (
  SELECT year(d) AS y, month(d) AS m, COUNT(DISTINCT user_id) AS mau FROM kept GROUP BY year(d), month(d)
)
SELECT
  s.activity_date,
  CAST(COALESCE(dau.dau, 0) AS BIGINT) AS dau,
  CAST(COALESCE(mau.mau, 0) AS BIGINT) AS mau,
  CASE WHEN COALESCE(mau.mau, 0) = 0 THEN NULL
       ELSE CAST(COALESCE(dau.dau, 0) AS DOUBLE) / mau.mau END AS stickiness
FROM spine s
LEFT JOIN dau ON dau.d = s.activity_date
LEFT JOIN mau ON mau.y = year(s.activity_date) AND mau.m = month(s.activity_date)
