-- Fees of the first 26 weeks of users observed that long, less the fees that refunds returned.
WITH ledger AS ({fee_revenue_ledger}),
amounts AS (SELECT DISTINCT * FROM payment_amounts),
refunds AS (
  SELECT a.refunded_transaction_id AS id, SUM(greatest(-COALESCE(p.service_fee, 0), 0)) AS fee
  FROM (SELECT DISTINCT * FROM payments) p JOIN amounts a ON a.transaction_id = p.transaction_id
  WHERE p.transaction_id LIKE 're%' AND CAST(timezone('UTC', p.created_at) AS DATE) <= DATE '2024-06-30'
  GROUP BY 1
),
f AS (SELECT user_id, role_type, MIN(transaction_date) AS f FROM ledger GROUP BY ALL)
SELECT f.user_id, f.role_type, f AS first_transaction_date, SUM(revenue) AS gross_fees,
  COALESCE(SUM(fee), 0) AS refunded_fees, SUM(revenue) - COALESCE(SUM(fee), 0) AS net_fees
FROM f JOIN ledger l ON l.user_id = f.user_id AND l.role_type = f.role_type AND l.transaction_date < f + 182
LEFT JOIN refunds r ON r.id = l.transaction_id
WHERE f + 182 <= DATE '2024-06-30'
GROUP BY f.user_id, f.role_type, f
