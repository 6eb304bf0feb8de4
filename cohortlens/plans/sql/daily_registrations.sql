-- New, live and test accounts per UTC registration date and role code.
SELECT
  CAST(timezone('UTC', created_at) AS DATE) AS registration_date,
  role_id,
  CAST(COUNT(*) AS BIGINT) AS new_users,
  CAST(COUNT(*) FILTER (WHERE deleted_at IS NULL AND is_test IS NOT TRUE) AS BIGINT) AS live_users,
  CAST(COUNT(*) FILTER (WHERE is_test) AS BIGINT) AS test_users
FROM users
GROUP BY CAST(timezone('UTC', created_at) AS DATE), role_id
