-- Typed post-snapshot history with snapshot date, posting date and post age.
SELECT DISTINCT *, CAST(timezone('UTC', created_at) AS DATE) AS snapshot_date,
  CAST(timezone('UTC', date_posted) AS DATE) AS posted_date,
  CAST(CAST(timezone('UTC', created_at) AS DATE) - CAST(timezone('UTC', date_posted) AS DATE) AS INTEGER) AS post_age_days
FROM post_snapshots
