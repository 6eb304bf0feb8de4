-- Weekly cumulative fees and repeat rate per first-payment cohort, role, tier and metro
-- bucket (as_of = 2024-06-30), ordered newest cohort first.
WITH pay AS (SELECT DISTINCT * FROM payments),
ok AS (SELECT id, role_id FROM users WHERE deleted_at IS NULL AND is_test IS FALSE),
ledger AS (
  SELECT CAST(timezone('UTC', p.created_at) AS DATE) AS transaction_date, p.from_user_id AS user_id,
         'brand' AS role_type, p.service_fee AS revenue
  FROM pay p JOIN ok f ON f.id = p.from_user_id JOIN ok t ON t.id = p.to_user_id
  WHERE substr(p.transaction_id, 1, 2) IN ('ch', 'py', 'pi') AND p.service_fee > 0 AND f.role_id = 2
  UNION ALL
  SELECT CAST(timezone('UTC', p.created_at) AS DATE), p.to_user_id, 'creator', p.creator_service_fee
  FROM pay p JOIN ok f ON f.id = p.from_user_id JOIN ok t ON t.id = p.to_user_id
  WHERE substr(p.transaction_id, 1, 2) = 'tr' AND p.creator_service_fee > 0 AND t.role_id IN (1, 3)
),
firsts AS (SELECT user_id, role_type, MIN(transaction_date) AS f FROM ledger GROUP BY user_id, role_type),
weeks AS (
  SELECT user_id, role_type, f, CAST(w AS INTEGER) AS w,
         f + CAST(7 * w AS INTEGER) AS ps, f + CAST(7 * w + 7 AS INTEGER) AS pe
  FROM (SELECT *, unnest(generate_series(0, 52)) AS w FROM firsts)
  WHERE f + CAST(7 * w + 7 AS INTEGER) <= DATE '2024-06-30'
),
weekly AS (
  SELECT wk.user_id, wk.role_type, wk.f, wk.w, wk.ps, wk.pe, COALESCE(SUM(l.revenue), 0) AS rev
  FROM weeks wk
  LEFT JOIN ledger l ON l.user_id = wk.user_id AND l.role_type = wk.role_type
    AND l.transaction_date >= wk.ps AND l.transaction_date < wk.pe
  GROUP BY wk.user_id, wk.role_type, wk.f, wk.w, wk.ps, wk.pe
),
days AS (
  SELECT wk.user_id, wk.role_type, wk.w, COUNT(DISTINCT l.transaction_date) AS n
  FROM weeks wk
  JOIN ledger l ON l.user_id = wk.user_id AND l.role_type = wk.role_type AND l.transaction_date < wk.pe
  GROUP BY wk.user_id, wk.role_type, wk.w
)
,
wl AS (
  SELECT weekly.user_id, weekly.role_type, weekly.f, weekly.w,
         SUM(weekly.rev) OVER (PARTITION BY weekly.user_id, weekly.role_type ORDER BY weekly.w) AS cum,
         weekly.rev, days.n
  FROM weekly
  JOIN days ON days.user_id = weekly.user_id AND days.role_type = weekly.role_type AND days.w = weekly.w
),
home AS (
  SELECT user_id, MAX(location_id) AS location_id
  FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
),
seg AS (
  SELECT
    u.id AS user_id,
    CASE WHEN u.role_id = 2 THEN 'brand' ELSE 'creator' END AS role_type,
    CASE
      WHEN p.followers BETWEEN 0 AND 9999 THEN 'Nano'
      WHEN p.followers BETWEEN 10000 AND 99999 THEN 'Micro'
      WHEN p.followers BETWEEN 100000 AND 499999 THEN 'Mid'
      WHEN p.followers BETWEEN 500000 AND 999999 THEN 'Macro'
      WHEN p.followers >= 1000000 THEN 'Mega'
      ELSE 'No Social Media verified'
    END AS instagram_tier,
    CASE WHEN l.city IN ('Miami', 'Miami Beach', 'Doral', 'Hialeah', 'Homestead', 'CoralGables')
         THEN 'Miami-Dade County' ELSE 'Other City' END AS cities
  FROM users u
  LEFT JOIN profile_insights p ON p.id = u.instagram_user_insights_id
  LEFT JOIN home h ON h.user_id = u.id
  LEFT JOIN locations l ON l.id = h.location_id
  WHERE u.role_id IN (1, 2, 3) AND u.deleted_at IS NULL AND u.is_test IS NOT TRUE
),
cohorts AS (
  SELECT s.role_type, s.instagram_tier, s.cities,
         wl.f - CAST(dayofweek(wl.f) AS INTEGER) AS first_transaction_week,
         wl.w AS week_number, wl.cum, wl.rev, wl.n
  FROM wl JOIN seg s ON s.user_id = wl.user_id AND s.role_type = wl.role_type
)
SELECT
  role_type, instagram_tier, cities, first_transaction_week, week_number,
  first_transaction_week + 7 * week_number AS transaction_week,
  CAST(COUNT(*) AS BIGINT) AS eligible_users,
  CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS users_with_second_transaction,
  CAST(SUM(cum) AS DECIMAL(38, 2)) AS total_cumulative_ltv,
  CAST(SUM(cum) AS DOUBLE) / COUNT(*) AS average_cumulative_ltv,
  CAST(SUM(cum) AS DOUBLE) / COUNT(*) AS ltv_per_user,
  CAST(COUNT(*) FILTER (WHERE n > 1) AS DOUBLE) / COUNT(*) AS second_transaction_rate,
  CAST(SUM(rev) AS DECIMAL(38, 2)) AS cohort_weekly_revenue
FROM cohorts
GROUP BY role_type, instagram_tier, cities, first_transaction_week, week_number
ORDER BY first_transaction_week DESC, role_type, instagram_tier, cities, week_number
