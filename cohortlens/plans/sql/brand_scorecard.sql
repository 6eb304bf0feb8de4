-- Per brand: entries, fees, creators paid, repeat creators and active span.
WITH pay AS (SELECT DISTINCT * FROM payments),
ok AS (SELECT id, role_id FROM users WHERE deleted_at IS NULL AND is_test IS FALSE),
ledger AS (
  SELECT p.transaction_id, CAST(timezone('UTC', p.created_at) AS DATE) AS transaction_date,
         p.from_user_id AS user_id, 'brand' AS role_type, p.service_fee AS revenue,
         p.to_user_id AS counterparty_id
  FROM pay p JOIN ok f ON f.id = p.from_user_id JOIN ok t ON t.id = p.to_user_id
  WHERE substr(p.transaction_id, 1, 2) IN ('ch', 'py', 'pi') AND p.service_fee > 0 AND f.role_id = 2
  UNION ALL
  SELECT p.transaction_id, CAST(timezone('UTC', p.created_at) AS DATE), p.to_user_id, 'creator',
         p.creator_service_fee, p.from_user_id
  FROM pay p JOIN ok f ON f.id = p.from_user_id JOIN ok t ON t.id = p.to_user_id
  WHERE substr(p.transaction_id, 1, 2) = 'tr' AND p.creator_service_fee > 0 AND t.role_id IN (1, 3)
),
pairs AS (
  SELECT user_id, counterparty_id, COUNT(DISTINCT transaction_date) AS days
  FROM ledger WHERE role_type = 'brand' GROUP BY user_id, counterparty_id
),
repeats AS (
  SELECT user_id, COUNT(*) FILTER (WHERE days >= 2) AS repeat_creators FROM pairs GROUP BY user_id
)
SELECT l.user_id, CAST(COUNT(*) AS BIGINT) AS entries, CAST(SUM(l.revenue) AS DECIMAL(28, 2)) AS fees,
  CAST(COUNT(DISTINCT l.counterparty_id) AS BIGINT) AS creators,
  CAST(MAX(r.repeat_creators) AS BIGINT) AS repeat_creators,
  MIN(l.transaction_date) AS first_date, MAX(l.transaction_date) AS last_date
FROM ledger l JOIN repeats r ON r.user_id = l.user_id
WHERE l.role_type = 'brand' GROUP BY l.user_id
