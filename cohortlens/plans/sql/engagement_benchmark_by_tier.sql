-- Engagement-rate statistics per follower tier and gender, one row per post and handle.
WITH e AS (
  WITH ps AS (SELECT DISTINCT * FROM post_snapshots),
  acc AS (SELECT DISTINCT * FROM account_snapshots),
  authors AS (
    SELECT
      id,
      tiktok_user_insights_id AS account_id,
      CASE
        WHEN lower(regexp_replace(gender, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'))
          IN ('female', 'trans femme', 'femboy', 'femenino') THEN 'Female'
        WHEN lower(regexp_replace(gender, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'))
          IN ('male', 'man', 'masculino') THEN 'Male'
        WHEN lower(regexp_replace(gender, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'))
          IN ('non binary', 'non-binary', 'no binarix', 'nonbinary', 'gender fluid', 'no binary',
              'fluid', 'nb', 'no binario') THEN 'Non-binary'
        ELSE 'Other'
      END AS gender,
      birthday
    FROM users
  ),
  pairs AS (
    SELECT
      ps.media_id,
      a.user_id,
      a.handle,
      au.gender,
      au.birthday,
      CAST(timezone('UTC', ps.date_posted) AS DATE) AS date_posted,
      ps.like_count, ps.comment_count, ps.play_count, ps.share_count, ps.save,
      a.followers,
      a.engagement_rate AS account_engagement_rate,
      CAST(CAST(timezone('UTC', ps.created_at) AS DATE) - CAST(timezone('UTC', ps.date_posted) AS DATE)
           AS INTEGER) AS post_maturity_days,
      CAST(timezone('UTC', ps.created_at) AS DATE) AS date_post_data,
      CAST(timezone('UTC', a.created_at) AS DATE) AS date_followers_data
    FROM ps
    JOIN authors au ON au.id = ps.user_id
    JOIN acc a ON a.id = au.account_id
      AND CAST(timezone('UTC', a.created_at) AS DATE) = CAST(timezone('UTC', ps.created_at) AS DATE)
    WHERE CAST(timezone('UTC', ps.created_at) AS DATE) - CAST(timezone('UTC', ps.date_posted) AS DATE)
          BETWEEN 7 AND 90
  ),
  flavours AS (SELECT DISTINCT campaign_id, flavour_id FROM campaign_flavours),
  home AS (
    SELECT user_id, MAX(location_id) AS location_id
    FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
  ),
  base AS (
    SELECT p.*, f.flavour_id, l.city AS raw_city, l.country AS raw_country
    FROM pairs p
    JOIN deal_media dm ON dm.media_id = p.media_id AND dm.platform = 'tiktok'
    LEFT JOIN deals d ON d.id = dm.lwt_id
    LEFT JOIN flavours f ON f.campaign_id = d.parent_job_id
    LEFT JOIN home h ON h.user_id = p.user_id
    LEFT JOIN locations l ON l.id = h.location_id
    WHERE p.followers > 0
  )
  SELECT
    media_id, user_id, handle,
    CASE WHEN raw_city IN ('Miami', 'Miami Beach', 'Doral', 'Hialeah', 'Homestead', 'CoralGables')
         THEN 'Miami-Dade County' ELSE raw_city END AS city,
    CASE WHEN raw_country = 'United States' THEN 'USA' ELSE raw_country END AS country,
    date_posted, gender, birthday, flavour_id,
    CAST(year(date_posted) - year(birthday) AS INTEGER) AS age_when_posted,
    CASE
      WHEN MAX(followers) >= 1000000 THEN 'Mega'
      WHEN MAX(followers) >= 500000 THEN 'Macro'
      WHEN MAX(followers) >= 100000 THEN 'Mid'
      WHEN MAX(followers) >= 10000 THEN 'Micro'
      ELSE 'Nano'
    END AS tiktok_tier,
    MAX(date_post_data) AS date_post_data,
    MAX(date_followers_data) AS date_followers_data,
    MAX(post_maturity_days) AS post_maturity_days,
    MAX(like_count) AS like_count,
    MAX(comment_count) AS comment_count,
    MAX(play_count) AS play_count,
    MAX(share_count) AS share_count,
    MAX(save) AS save,
    MAX(followers) AS followers,
    ROUND(CAST(MAX(like_count) + MAX(comment_count) + MAX(share_count) + MAX(save) AS DOUBLE)
          / MAX(followers), 8) AS post_engagement_rate,
    MAX(account_engagement_rate) AS account_engagement_rate
  FROM base
  GROUP BY media_id, user_id, handle, raw_city, raw_country, date_posted, gender, birthday, flavour_id
),
reduced AS (
  SELECT DISTINCT media_id, handle, tiktok_tier, gender, post_engagement_rate
  FROM e WHERE post_engagement_rate IS NOT NULL
)
SELECT tiktok_tier, gender, CAST(COUNT(DISTINCT media_id) AS BIGINT) AS posts,
  CAST(COUNT(*) AS BIGINT) AS rows, AVG(post_engagement_rate) AS mean_rate,
  list_sort(list(post_engagement_rate) FILTER (WHERE post_engagement_rate IS NOT NULL))[CAST(ceil(COUNT(post_engagement_rate) * 0.5) AS INTEGER)] AS median_rate,
  MAX(post_engagement_rate) AS max_rate
FROM reduced GROUP BY tiktok_tier, gender
