-- The last reading of each post and day against the newest follower count known at that time.
WITH s AS (
  SELECT DISTINCT *, CAST(timezone('UTC', created_at) AS DATE) AS d,
    CAST(timezone('UTC', created_at) AS DATE) - CAST(timezone('UTC', date_posted) AS DATE) AS age
  FROM post_snapshots
),
r AS (
  SELECT * FROM s WHERE age BETWEEN 0 AND 90
  QUALIFY ROW_NUMBER() OVER (PARTITION BY media_id, d ORDER BY created_at DESC) = 1
),
h AS (SELECT DISTINCT id, created_at, followers FROM account_snapshots WHERE followers > 0),
x AS (
  SELECT r.age, h.followers,
    CAST(r.like_count + r.comment_count + r.share_count + r.save AS DOUBLE) / h.followers AS rate
  FROM r JOIN users u ON u.id = r.user_id
  ASOF JOIN h ON h.id = u.tiktok_user_insights_id AND r.created_at >= h.created_at
)
SELECT CASE WHEN followers < 10000 THEN 'Nano' WHEN followers < 100000 THEN 'Micro' WHEN followers < 500000 THEN 'Mid'
    WHEN followers < 1000000 THEN 'Macro' ELSE 'Mega' END AS tiktok_tier,
  CAST(age AS INTEGER) AS post_age, COUNT(*) AS readings, AVG(rate) AS mean_rate, quantile_disc(rate, 0.5) AS median_rate
FROM x WHERE rate IS NOT NULL GROUP BY 1, 2
