-- Live creators per registration date, follower tier and metro bucket.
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
)
SELECT registration_date, instagram_tier, cities, CAST(COUNT(*) AS BIGINT) AS eligible_users
FROM seg WHERE role_id IN (1, 3) AND is_live
GROUP BY registration_date, instagram_tier, cities
