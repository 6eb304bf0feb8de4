-- Live creators by gender label, age band and follower tier.
WITH demo AS (
  WITH home AS (
    SELECT user_id, MAX(location_id) AS location_id
    FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
  )
  SELECT
    u.id AS user_id,
    CASE
        WHEN lower(regexp_replace(u.gender, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) IN ('female', 'trans femme', 'femboy', 'femenino') THEN 'Female'
        WHEN lower(regexp_replace(u.gender, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) IN ('male', 'man', 'masculino') THEN 'Male'
        WHEN lower(regexp_replace(u.gender, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) IN ('non binary', 'non-binary', 'no binarix', 'nonbinary', 'gender fluid',
          'no binary', 'fluid', 'nb', 'no binario') THEN 'Non-binary'
        ELSE 'Other'
      END AS gender,
    u.birthday,
    CAST(2024 - year(u.birthday) AS INTEGER) AS age_years,
    CASE WHEN l.city IN ('Miami', 'Miami Beach', 'Doral', 'Hialeah', 'Homestead', 'CoralGables') THEN 'Miami-Dade County' ELSE l.city END AS city,
    CASE WHEN l.country = 'United States' THEN 'USA' ELSE l.country END AS country
  FROM users u
  LEFT JOIN home h ON h.user_id = u.id
  LEFT JOIN locations l ON l.id = h.location_id
),
home AS (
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
SELECT d.gender,
  CASE WHEN d.age_years IS NULL OR d.age_years < 13 OR d.age_years > 100 THEN 'unknown'
       WHEN d.age_years <= 17 THEN '13-17' WHEN d.age_years <= 24 THEN '18-24'
       WHEN d.age_years <= 34 THEN '25-34' WHEN d.age_years <= 44 THEN '35-44' ELSE '45+' END
    AS age_band,
  s.instagram_tier, CAST(COUNT(*) AS BIGINT) AS creators
FROM seg s JOIN demo d ON d.user_id = s.user_id
WHERE s.role_id IN (1, 3) AND s.is_live
GROUP BY 1, 2, 3
