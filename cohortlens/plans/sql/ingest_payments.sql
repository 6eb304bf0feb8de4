-- Typed payments, one row per transaction id, with id prefix and UTC date.
SELECT DISTINCT transaction_id,
  CASE WHEN strpos(transaction_id, '_') > 0 THEN substr(transaction_id, 1, strpos(transaction_id, '_') - 1)
       ELSE transaction_id END AS prefix,
  from_user_id, to_user_id, service_fee, creator_service_fee, created_at,
  CAST(timezone('UTC', created_at) AS DATE) AS created_date
FROM payments
