-- Monthly gross value of brand charges between real accounts, and what was refunded of it.
WITH ok AS (SELECT id, role_id FROM users WHERE deleted_at IS NULL AND is_test IS FALSE),
amounts AS (SELECT DISTINCT * FROM payment_amounts),
c AS (
  SELECT CAST(date_trunc('month', timezone('UTC', p.created_at)) AS DATE) AS month, p.service_fee AS fee,
    (SELECT a.gross_amount FROM amounts a WHERE a.transaction_id = p.transaction_id) AS gross,
    (SELECT SUM(a.gross_amount) FROM amounts a WHERE a.refunded_transaction_id = p.transaction_id
       AND a.transaction_id LIKE 're%') AS refunded
  FROM (SELECT DISTINCT * FROM payments) p
  JOIN ok f ON f.id = p.from_user_id AND f.role_id = 2 JOIN ok t ON t.id = p.to_user_id
  WHERE substr(p.transaction_id, 1, 2) IN ('ch', 'py', 'pi')
),
m AS (
  SELECT month, COUNT(*) AS charges, COUNT(*) FILTER (WHERE gross IS NULL) AS unpriced,
    COALESCE(SUM(gross), 0) AS gross, COALESCE(SUM(refunded), 0) AS refunded,
    COALESCE(SUM(fee) FILTER (WHERE fee > 0 AND gross IS NOT NULL), 0) AS fees
  FROM c GROUP BY month
)
SELECT month, charges, unpriced AS unpriced_charges, gross AS gross_value, refunded AS refunded_value,
  gross - refunded AS net_value, fees, CASE WHEN gross <> 0 THEN CAST(fees AS DOUBLE) / CAST(gross AS DOUBLE) END AS take_rate
FROM m
