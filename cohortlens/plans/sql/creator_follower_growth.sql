-- Monthly follower change per social account.
WITH s AS (SELECT DISTINCT * FROM account_snapshots WHERE followers IS NOT NULL)
SELECT id, CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS month,
  arg_min(followers, created_at) AS first_followers,
  arg_max(followers, created_at) AS last_followers,
  arg_max(followers, created_at) - arg_min(followers, created_at) AS change,
  CAST(COUNT(DISTINCT created_at) AS BIGINT) AS snapshots
FROM s GROUP BY id, CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE)
