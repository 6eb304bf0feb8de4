-- Rows and fee totals per first rule that keeps a payment out of the fee ledger.
WITH numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id, from_user_id, to_user_id, service_fee,
    creator_service_fee, created_at) AS copy_no
  FROM payments
),
sided AS (
  SELECT n.*, substr(n.transaction_id, 1, 2) IN ('ch', 'py', 'pi') AS brand,
    substr(n.transaction_id, 1, 2) = 'tr' AS creator,
    f.id AS payer, f.role_id AS payer_role, f.deleted_at AS payer_deleted, f.is_test AS payer_test,
    t.id AS payee, t.role_id AS payee_role, t.deleted_at AS payee_deleted, t.is_test AS payee_test
  FROM numbered n
  LEFT JOIN users f ON f.id = n.from_user_id
  LEFT JOIN users t ON t.id = n.to_user_id
),
reasons AS (
  SELECT *, CASE
    WHEN copy_no > 1 THEN 'repeated_row'
    WHEN NOT (brand OR creator) THEN 'unknown_prefix'
    WHEN brand AND (service_fee IS NULL OR service_fee <= 0) THEN 'no_fee'
    WHEN creator AND (creator_service_fee IS NULL OR creator_service_fee <= 0) THEN 'no_fee'
    WHEN payer IS NULL OR payee IS NULL THEN 'unknown_party'
    WHEN payer_deleted IS NOT NULL OR payee_deleted IS NOT NULL THEN 'deleted_party'
    WHEN payer_test IS DISTINCT FROM FALSE OR payee_test IS DISTINCT FROM FALSE THEN 'test_party'
    WHEN brand AND payer_role IS DISTINCT FROM 2 THEN 'wrong_role'
    WHEN creator AND (payee_role IS NULL OR payee_role NOT IN (1, 3)) THEN 'wrong_role'
    ELSE 'kept' END AS reason
  FROM sided
)
SELECT reason, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(SUM(service_fee) AS DECIMAL(28, 2)) AS service_fee,
  CAST(SUM(creator_service_fee) AS DECIMAL(28, 2)) AS creator_service_fee
FROM reasons GROUP BY reason
