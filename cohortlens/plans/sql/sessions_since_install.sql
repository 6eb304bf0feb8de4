-- Sessions of creators by date of their first install and days since, from the start of the event log.
WITH days AS ({user_daily_activity}),
i AS (
  SELECT a.user_id, CAST(timezone('UTC', MIN(a.installed_at)) AS DATE) AS d
  FROM app_installs a JOIN users u ON u.id = a.user_id
  WHERE u.role_id IN (1, 3) AND u.deleted_at IS NULL AND u.is_test IS NOT TRUE
  GROUP BY a.user_id
),
n AS (
  SELECT d, installed, CAST(unnest(range(0, DATE '2024-06-30' - d + 1)) AS INTEGER) AS n
  FROM (SELECT d, COUNT(*) AS installed FROM i GROUP BY d)
),
seen AS (
  SELECT i.d, days.activity_date - i.d AS n, COUNT(*) AS active, SUM(sessions) AS sessions
  FROM days JOIN i ON i.user_id = days.user_id GROUP BY 1, 2
)
SELECT n.d AS install_date, n.n AS days_since_install, installed AS installed_users,
  COALESCE(active, 0) AS active_users, CAST(COALESCE(sessions, 0) AS BIGINT) AS sessions,
  CAST(COALESCE(sessions, 0) AS DOUBLE) / installed AS sessions_per_installed_user
FROM n LEFT JOIN seen ON seen.d = n.d AND seen.n = n.n
WHERE n.d + n.n >= (SELECT CAST(timezone('UTC', MIN(created_at_timestamp)) AS DATE) FROM app_events)
