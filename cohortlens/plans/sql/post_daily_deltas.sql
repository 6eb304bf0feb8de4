-- Day-over-day like and play growth per post from each day's last reading (NULLs kept).
WITH s AS (SELECT DISTINCT * FROM post_snapshots),
ranked AS (
  SELECT media_id, CAST(timezone('UTC', created_at) AS DATE) AS snapshot_date, like_count,
    play_count,
    ROW_NUMBER() OVER (PARTITION BY media_id, CAST(timezone('UTC', created_at) AS DATE)
                       ORDER BY created_at DESC) AS rn
  FROM s
),
daily AS (SELECT media_id, snapshot_date, like_count, play_count FROM ranked WHERE rn = 1)
SELECT media_id, snapshot_date,
  like_count, like_count - LAG(like_count) OVER w AS like_delta,
  play_count, play_count - LAG(play_count) OVER w AS play_delta
FROM daily WINDOW w AS (PARTITION BY media_id ORDER BY snapshot_date)
