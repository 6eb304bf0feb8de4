-- One row per post with its newest snapshot and the number of distinct fetch times.
WITH s AS (SELECT DISTINCT * FROM post_snapshots),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY media_id ORDER BY created_at DESC) AS rn,
         COUNT(*) OVER (PARTITION BY media_id) AS n
  FROM s
)
SELECT media_id, user_id, date_posted, created_at, like_count, comment_count, play_count,
  share_count, save, CAST(n AS BIGINT) AS snapshot_count
FROM ranked WHERE rn = 1
