-- Connected groups of users joined by the payer and payee of every payment whose transaction
-- id is a fee entry; component_id is the smallest user id of the group.
WITH RECURSIVE ledger AS (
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
),
pairs AS (
  SELECT DISTINCT from_user_id AS a, to_user_id AS b
  FROM payments WHERE transaction_id IN (SELECT transaction_id FROM ledger)
),
e AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
nodes AS (SELECT DISTINCT a AS node FROM e),
reach(node, comp) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, r.comp FROM reach r JOIN e ON e.a = r.node
),
labels AS (SELECT node, MIN(comp) AS component FROM reach GROUP BY node),
sizes AS (SELECT component, COUNT(*) AS n FROM labels GROUP BY component)
SELECT CAST(l.node AS BIGINT) AS user_id, CAST(l.component AS BIGINT) AS component_id,
       CAST(s.n AS BIGINT) AS component_size
FROM labels l JOIN sizes s ON s.component = l.component
