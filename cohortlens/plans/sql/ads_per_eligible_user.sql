-- Ad impressions per eligible creator per registration cohort and day since registration,
-- written with a user-level day spine.
WITH home AS (
  SELECT user_id, MAX(location_id) AS location_id
  FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
),
members AS (
  SELECT
    u.id AS user_id,
    CASE
      WHEN p.followers BETWEEN 0 AND 9999 THEN 'Nano'
      WHEN p.followers BETWEEN 10000 AND 99999 THEN 'Micro'
      WHEN p.followers BETWEEN 100000 AND 499999 THEN 'Mid'
      WHEN p.followers BETWEEN 500000 AND 999999 THEN 'Macro'
      WHEN p.followers >= 1000000 THEN 'Mega'
      ELSE 'No Social Media verified'
    END AS tier,
    CASE WHEN l.city IN ('Miami', 'Miami Beach', 'Doral', 'Hialeah', 'Homestead', 'CoralGables')
         THEN 'Miami-Dade County' ELSE 'Other City' END AS cities,
    CAST(timezone('UTC', u.created_at) AS DATE) AS reg
  FROM users u
  LEFT JOIN profile_insights p ON p.id = u.instagram_user_insights_id
  LEFT JOIN home h ON h.user_id = u.id
  LEFT JOIN locations l ON l.id = h.location_id
  WHERE u.role_id IN (1, 3) AND u.deleted_at IS NULL AND u.is_test IS NOT TRUE
),
spine AS (
  SELECT user_id, tier, cities, reg, CAST(n AS INTEGER) AS n, reg + CAST(n AS INTEGER) AS day
  FROM (SELECT *, unnest(generate_series(0, DATE '2024-06-30' - reg)) AS n
        FROM members WHERE reg <= DATE '2024-06-30')
),
ads AS (
  SELECT TRY_CAST(user_id AS DECIMAL(38, 9)) AS uid,
    CAST(timezone('UTC', created_at_timestamp) AS DATE) AS d, COUNT(*) AS n
  FROM (SELECT DISTINCT event_id, user_id, created_at_timestamp FROM app_events
        WHERE event_name IN ('AD_IMPRESSION'))
  GROUP BY 1, 2
)
SELECT
  s.reg AS registration_date,
  s.n AS days_since_registered,
  s.tier AS eligible_instagram_tier,
  s.cities AS eligible_cities,
  CAST(COUNT(DISTINCT s.user_id) AS BIGINT) AS eligible_users,
  CAST(COALESCE(SUM(a.n), 0) AS BIGINT) AS ad_events,
  CAST(COALESCE(SUM(a.n), 0) AS DOUBLE) / COUNT(DISTINCT s.user_id) AS ads_per_eligible_user
FROM spine s
LEFT JOIN ads a ON a.uid = s.user_id AND a.d = s.day
GROUP BY s.reg, s.n, s.tier, s.cities
