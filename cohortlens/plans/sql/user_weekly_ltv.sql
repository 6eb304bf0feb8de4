-- Per paying user and complete week since the first fee, written as a range join of
-- entries against week intervals, with as_of = 2024-06-30.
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
SELECT
  weekly.user_id, weekly.role_type, weekly.f AS first_transaction_date, weekly.w AS week_number,
  weekly.ps AS period_start, weekly.pe AS period_end,
  CAST(weekly.rev AS DECIMAL(38, 2)) AS weekly_revenue,
  CAST(SUM(weekly.rev) OVER (PARTITION BY weekly.user_id, weekly.role_type ORDER BY weekly.w)
       AS DECIMAL(38, 2)) AS cumulative_ltv,
  CAST(days.n AS BIGINT) AS cumulative_payment_days
FROM weekly
JOIN days ON days.user_id = weekly.user_id AND days.role_type = weekly.role_type AND days.w = weekly.w
