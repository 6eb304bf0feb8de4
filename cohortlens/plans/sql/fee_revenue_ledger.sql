-- Fee entries: brand charges credit the payer's service fee, creator transfers the payee's fee.
WITH pay AS (SELECT DISTINCT * FROM payments),
ok AS (SELECT id, role_id FROM users WHERE deleted_at IS NULL AND is_test IS FALSE),
brand AS (
  SELECT p.transaction_id, CAST(timezone('UTC', p.created_at) AS DATE) AS transaction_date,
         p.from_user_id AS user_id, 'brand' AS role_type, p.service_fee AS revenue
  FROM pay p JOIN ok f ON f.id = p.from_user_id JOIN ok t ON t.id = p.to_user_id
  WHERE substr(p.transaction_id, 1, 2) IN ('ch', 'py', 'pi') AND p.service_fee > 0 AND f.role_id = 2
),
creator AS (
  SELECT p.transaction_id, CAST(timezone('UTC', p.created_at) AS DATE) AS transaction_date,
         p.to_user_id AS user_id, 'creator' AS role_type, p.creator_service_fee AS revenue
  FROM pay p JOIN ok f ON f.id = p.from_user_id JOIN ok t ON t.id = p.to_user_id
  WHERE substr(p.transaction_id, 1, 2) = 'tr' AND p.creator_service_fee > 0 AND t.role_id IN (1, 3)
)
SELECT transaction_id, transaction_date, user_id, role_type, CAST(revenue AS DECIMAL(18, 2)) AS revenue
FROM brand
UNION ALL
SELECT transaction_id, transaction_date, user_id, role_type, CAST(revenue AS DECIMAL(18, 2)) AS revenue
FROM creator
