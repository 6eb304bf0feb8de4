-- Rows breaking each dimension rule, one row per check (zeros included).
SELECT 'users' AS table_name, 'users_repeated_id' AS check_name,
  CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM users GROUP BY id) WHERE n > 1), 0) AS BIGINT) AS failing_rows
UNION ALL SELECT 'users', 'users_null_role', CAST((SELECT COUNT(*) FROM users WHERE role_id IS NULL) AS BIGINT)
UNION ALL SELECT 'users', 'users_unknown_role', CAST((SELECT COUNT(*) FROM users WHERE role_id NOT IN (1, 2, 3, 4)) AS BIGINT)
UNION ALL SELECT 'users', 'users_null_is_test', CAST((SELECT COUNT(*) FROM users WHERE is_test IS NULL) AS BIGINT)
UNION ALL SELECT 'users', 'users_birthday_out_of_range', CAST((SELECT COUNT(*) FROM users
  WHERE birthday < DATE '1920-01-01' OR birthday > CAST(timezone('UTC', created_at) AS DATE)) AS BIGINT)
UNION ALL SELECT 'profile_insights', 'profile_insights_bad_followers', CAST((SELECT COUNT(*) FROM profile_insights
  WHERE followers IS NULL OR followers < 0) AS BIGINT)
UNION ALL SELECT 'locations', 'locations_null_city', CAST((SELECT COUNT(*) FROM locations WHERE city IS NULL) AS BIGINT)
UNION ALL SELECT 'deals', 'deals_deleted_before_created', CAST((SELECT COUNT(*) FROM deals WHERE deleted_at < created_at) AS BIGINT)
UNION ALL SELECT 'user_locations', 'user_locations_repeated_row', CAST((SELECT COUNT(*) - COUNT(DISTINCT (user_id, location_id, user_location_type_id))
  FROM user_locations) AS BIGINT)
UNION ALL SELECT 'campaign_flavours', 'campaign_flavours_repeated_row', CAST((SELECT COUNT(*) - COUNT(DISTINCT (campaign_id, flavour_id))
  FROM campaign_flavours) AS BIGINT)
