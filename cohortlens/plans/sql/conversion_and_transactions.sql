-- Per registration date and role: registered, converted, share and fee entries.
WITH home AS (
  SELECT user_id, MAX(location_id) AS location_id
  FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
),
seg AS (
  SELECT
    u.id AS user_id, u.role_id,
    CASE WHEN u.role_id = 2 THEN 'brand' WHEN u.role_id IN (1, 3) THEN 'creator' END AS role_type,
    CAST(timezone('UTC', u.created_at) AS DATE) AS registration_date,
    (u.deleted_at IS NULL AND u.is_test IS NOT TRUE) AS is_live,
    CASE
      WHEN p.followers BETWEEN 0 AND 9999 THEN 'Nano'
      WHEN p.followers BETWEEN 10000 AND 99999 THEN 'Micro'
      WHEN p.followers BETWEEN 100000 AND 499999 THEN 'Mid'
      WHEN p.followers BETWEEN 500000 AND 999999 THEN 'Macro'
      WHEN p.followers >= 1000000 THEN 'Mega'
      ELSE 'No Social Media verified'
    END AS instagram_tier,
    CASE WHEN l.city IN ('Miami', 'Miami Beach', 'Doral', 'Hialeah', 'Homestead', 'CoralGables') THEN 'Miami-Dade County' ELSE 'Other City' END AS cities
  FROM users u
  LEFT JOIN profile_insights p ON p.id = u.instagram_user_insights_id
  LEFT JOIN home h ON h.user_id = u.id
  LEFT JOIN locations l ON l.id = h.location_id
),
pay AS (SELECT DISTINCT * FROM payments),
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
pop AS (
  SELECT user_id, role_type, registration_date FROM seg
  WHERE role_type IS NOT NULL AND is_live AND registration_date <= DATE '2024-06-30'
),
per_user AS (
  SELECT p.user_id, COUNT(l.transaction_id) AS n
  FROM pop p LEFT JOIN ledger l ON l.user_id = p.user_id
    AND l.transaction_date BETWEEN p.registration_date AND DATE '2024-06-30'
  GROUP BY p.user_id
)
SELECT p.registration_date, p.role_type,
  CAST(COUNT(*) AS BIGINT) AS registered_users,
  CAST(COUNT(*) FILTER (WHERE u.n > 0) AS BIGINT) AS converted_users,
  CAST(COUNT(*) FILTER (WHERE u.n > 0) AS DOUBLE) / COUNT(*) AS conversion_rate,
  CAST(SUM(u.n) AS BIGINT) AS transactions
FROM pop p JOIN per_user u ON u.user_id = p.user_id
GROUP BY p.registration_date, p.role_type
