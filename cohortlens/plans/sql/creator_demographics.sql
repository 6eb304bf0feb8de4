-- Per user: gender label, birthday, age at 2024-06-30 and canonical home place.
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
