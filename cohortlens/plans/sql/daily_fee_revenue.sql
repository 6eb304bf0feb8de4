-- Fee revenue, entries and paying users per day and side.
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
)
SELECT transaction_date, role_type, CAST(COUNT(*) AS BIGINT) AS entries,
  CAST(SUM(revenue) AS DECIMAL(28, 2)) AS revenue, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM ledger GROUP BY transaction_date, role_type
