-- Child rows pointing at a missing parent, per link between tables.
SELECT 'user_locations.user_id>users.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.user_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM user_locations c LEFT JOIN (SELECT DISTINCT id AS k FROM users) p ON p.k = c.user_id
WHERE c.user_id IS NOT NULL
UNION ALL
SELECT 'user_locations.location_id>locations.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.location_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM user_locations c LEFT JOIN (SELECT DISTINCT id AS k FROM locations) p ON p.k = c.location_id
WHERE c.location_id IS NOT NULL
UNION ALL
SELECT 'payments.from_user_id>users.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.from_user_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM payments c LEFT JOIN (SELECT DISTINCT id AS k FROM users) p ON p.k = c.from_user_id
WHERE c.from_user_id IS NOT NULL
UNION ALL
SELECT 'payments.to_user_id>users.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.to_user_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM payments c LEFT JOIN (SELECT DISTINCT id AS k FROM users) p ON p.k = c.to_user_id
WHERE c.to_user_id IS NOT NULL
UNION ALL
SELECT 'users.instagram_user_insights_id>profile_insights.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.instagram_user_insights_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM users c LEFT JOIN (SELECT DISTINCT id AS k FROM profile_insights) p ON p.k = c.instagram_user_insights_id
WHERE c.instagram_user_insights_id IS NOT NULL
UNION ALL
SELECT 'users.tiktok_user_insights_id>account_snapshots.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.tiktok_user_insights_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM users c LEFT JOIN (SELECT DISTINCT id AS k FROM account_snapshots) p ON p.k = c.tiktok_user_insights_id
WHERE c.tiktok_user_insights_id IS NOT NULL
UNION ALL
SELECT 'post_snapshots.user_id>users.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.user_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM post_snapshots c LEFT JOIN (SELECT DISTINCT id AS k FROM users) p ON p.k = c.user_id
WHERE c.user_id IS NOT NULL
UNION ALL
SELECT 'account_snapshots.user_id>users.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.user_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM account_snapshots c LEFT JOIN (SELECT DISTINCT id AS k FROM users) p ON p.k = c.user_id
WHERE c.user_id IS NOT NULL
UNION ALL
SELECT 'deal_media.lwt_id>deals.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.lwt_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM deal_media c LEFT JOIN (SELECT DISTINCT id AS k FROM deals) p ON p.k = c.lwt_id
WHERE c.lwt_id IS NOT NULL
UNION ALL
SELECT 'deal_media.media_id>post_snapshots.media_id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.media_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM deal_media c LEFT JOIN (SELECT DISTINCT media_id AS k FROM post_snapshots) p ON p.k = c.media_id
WHERE c.media_id IS NOT NULL
UNION ALL
SELECT 'deals.parent_job_id>campaign_flavours.campaign_id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.parent_job_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM deals c LEFT JOIN (SELECT DISTINCT campaign_id AS k FROM campaign_flavours) p ON p.k = c.parent_job_id
WHERE c.parent_job_id IS NOT NULL
UNION ALL
SELECT 'app_events.user_id>users.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.user_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM app_events c LEFT JOIN (SELECT DISTINCT id AS k FROM users) p ON p.k = TRY_CAST(c.user_id AS DECIMAL(38, 9))
WHERE c.user_id IS NOT NULL
UNION ALL
SELECT 'app_events.event_prop_lwt_id>deals.id' AS link,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows,
  CAST(COUNT(DISTINCT c.event_prop_lwt_id) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values
FROM app_events c LEFT JOIN (SELECT DISTINCT id AS k FROM deals) p ON p.k = TRY_CAST(c.event_prop_lwt_id AS DECIMAL(38, 9))
WHERE c.event_prop_lwt_id IS NOT NULL
