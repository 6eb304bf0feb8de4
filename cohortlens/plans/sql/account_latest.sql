-- One row per social account with its newest snapshot and first-seen time.
WITH s AS (SELECT DISTINCT * FROM account_snapshots),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC) AS rn,
         MIN(created_at) OVER (PARTITION BY id) AS first_seen
  FROM s
)
SELECT id, user_id, handle, followers, engagement_rate, created_at, first_seen
FROM ranked WHERE rn = 1
