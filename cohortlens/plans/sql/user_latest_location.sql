-- Home place per user: highest home-type location id with its city and country.
WITH home AS (
  SELECT user_id, MAX(location_id) AS location_id
  FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
)
SELECT h.user_id, h.location_id, l.city, l.country
FROM home h LEFT JOIN locations l ON l.id = h.location_id
