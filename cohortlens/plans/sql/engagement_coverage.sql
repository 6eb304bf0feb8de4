-- Per post: matured snapshots, those with a same-day account snapshot, those usable.
WITH ps AS (SELECT DISTINCT * FROM post_snapshots),
acc AS (SELECT DISTINCT * FROM account_snapshots),
matched AS (
  SELECT ps.media_id, ps.created_at, MAX(COALESCE(a.followers > 0, FALSE)) AS positive
  FROM ps JOIN users u ON u.id = ps.user_id
  JOIN acc a ON a.id = u.tiktok_user_insights_id
    AND CAST(timezone('UTC', a.created_at) AS DATE) = CAST(timezone('UTC', ps.created_at) AS DATE)
  GROUP BY ps.media_id, ps.created_at
),
win AS (
  SELECT media_id, created_at,
    CAST(timezone('UTC', created_at) AS DATE) - CAST(timezone('UTC', date_posted) AS DATE)
      BETWEEN 7 AND 90 AS in_window
  FROM ps
)
SELECT w.media_id,
  CAST(COUNT(*) FILTER (WHERE w.in_window) AS BIGINT) AS window_snapshots,
  CAST(COUNT(*) FILTER (WHERE w.in_window AND m.media_id IS NOT NULL) AS BIGINT) AS matched_snapshots,
  CAST(COUNT(*) FILTER (WHERE w.in_window AND m.positive) AS BIGINT) AS positive_snapshots
FROM win w LEFT JOIN matched m ON m.media_id = w.media_id AND m.created_at = w.created_at
GROUP BY w.media_id
