-- Kaplan-Meier estimate of the share with a first fee: one risk set per role and day.
WITH ledger AS ({fee_revenue_ledger}),
u AS (
  SELECT user_id, role_type, registration_date AS r FROM ({user_segments})
  WHERE is_live AND role_type IS NOT NULL AND registration_date <= DATE '2024-06-30'
    AND registration_date >= (SELECT CAST(timezone('UTC', MIN(created_at)) AS DATE) FROM payments)
),
c AS (
  SELECT u.*, (SELECT MIN(transaction_date) FROM ledger l WHERE l.user_id = u.user_id
    AND l.role_type = u.role_type AND l.transaction_date BETWEEN u.r AND DATE '2024-06-30') - r AS day,
    DATE '2024-06-30' - r AS observed
  FROM u
),
days AS (
  SELECT role_type, CAST(unnest(range(0, last + 1)) AS INTEGER) AS n
  FROM (SELECT role_type, MAX(COALESCE(day, observed)) AS last FROM c GROUP BY role_type)
),
risk AS (
  SELECT days.role_type, n, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE day = n) AS converted
  FROM days JOIN c ON c.role_type = days.role_type AND observed >= n AND (day IS NULL OR day >= n)
  GROUP BY days.role_type, n
)
SELECT role_type, n AS days_since_registered, at_risk, converted,
  1 - product(1 - CAST(converted AS DOUBLE) / at_risk) OVER (PARTITION BY role_type ORDER BY n) AS converted_share
FROM risk
