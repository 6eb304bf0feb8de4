-- Per creator: responsiveness, creator fees and best post engagement.
WITH f AS (
  WITH ev AS (
    SELECT DISTINCT event_id, user_id, event_name, created_at_timestamp, event_prop_lwt_id,
           event_prop_creator_id
    FROM app_events
    WHERE event_name IN ('SEND_LWT_OFFER__SUCCESS', 'SEND_LWT_OFFER_ACCEPTED__SUCCESS',
      'ACCEPT_LWT_OFFER__SUCCESS', 'DECLINE_LWT_OFFER__SUCCESS', 'SEND_LWT_NEGOTIATION__SUCCESS',
      'SEND_LWT_APPLICATION__SUCCESS', 'LWT_CHAT_SCREEN_TEXT_INPUT_SEND', 'SEND_LWT_DRAFT__SUCCESS',
      'POST_DELIVERED__SUCCESS', 'RECEIVE_PAID_LWT__SUCCESS')
      AND created_at_timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  ),
  joined AS (
    SELECT ev.*, u.role_id, u.is_test, u.deleted_at AS user_deleted, d.created_at AS lwt_date,
           d.deleted_at AS deal_deleted
    FROM ev
    LEFT JOIN users u ON u.id = TRY_CAST(ev.user_id AS DECIMAL(38, 9))
    LEFT JOIN deals d ON d.id = TRY_CAST(ev.event_prop_lwt_id AS DECIMAL(38, 9))
  ),
  t AS (
    SELECT
      event_id,
      event_prop_lwt_id AS thread_key,
      CAST(ROW_NUMBER() OVER (PARTITION BY event_prop_lwt_id ORDER BY created_at_timestamp, event_id)
           AS INTEGER) AS event_order,
      event_name,
      CASE WHEN role_id = 2 THEN 'Brand' WHEN role_id = 1 THEN 'Influencer' ELSE 'Other' END AS role,
      created_at_timestamp,
      COALESCE(TRY_CAST(event_prop_creator_id AS DECIMAL(38, 9)), TRY_CAST(user_id AS DECIMAL(38, 9)))
        AS creator_id,
      lwt_date
    FROM joined
    WHERE is_test IS NOT TRUE AND user_deleted IS NULL AND deal_deleted IS NULL
  ),
  e1 AS (
    SELECT * FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY thread_key ORDER BY event_order) AS brand_rank
      FROM t WHERE role = 'Brand') WHERE brand_rank = 1
  ),
  nxt AS (
    SELECT e1.*, e2.event_name AS n2, e2.role AS r2, e2.created_at_timestamp AS t2,
           e3.event_name AS n3, e3.role AS r3, e3.created_at_timestamp AS t3
    FROM e1
    LEFT JOIN t e2 ON e2.thread_key = e1.thread_key AND e2.event_order = e1.event_order + 1
    LEFT JOIN t e3 ON e3.thread_key = e1.thread_key AND e3.event_order = e1.event_order + 2
  ),
  echoes AS (
    SELECT *,
      (n2 IS NOT NULL AND (n2 = event_name
        OR (epoch_us(t2) - epoch_us(created_at_timestamp)) // 1000000 <= 2)) AS echo2,
      (n3 IS NOT NULL AND (n3 = event_name
        OR (epoch_us(t3) - epoch_us(created_at_timestamp)) // 1000000 <= 2)) AS echo3
    FROM nxt
  ),
  replies AS (
    SELECT *,
      CASE WHEN echo3 THEN NULL WHEN echo2 OR r2 = 'Brand' THEN n3 ELSE n2 END AS reply_name,
      CASE WHEN echo3 THEN NULL WHEN echo2 OR r2 = 'Brand' THEN r3 ELSE r2 END AS reply_role,
      CASE WHEN echo3 THEN NULL WHEN echo2 OR r2 = 'Brand' THEN t3 ELSE t2 END AS reply_time
    FROM echoes
  ),
  home AS (
    SELECT user_id, MAX(location_id) AS location_id
    FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
  )
  SELECT
    r.lwt_date,
    r.thread_key AS event_prop_lwt_id,
    r.creator_id,
    CASE WHEN l.country IN ('United States', 'USA') THEN 'USA' ELSE 'Other Countries' END AS countries,
    CASE WHEN l.city IN ('Miami', 'Miami Beach', 'Doral', 'Hialeah', 'Homestead', 'CoralGables')
         THEN 'Miami-Dade County' ELSE 'Other cities' END AS cities,
    r.event_name AS first_event,
    r.role AS first_event_role,
    r.created_at_timestamp AS first_event_time,
    COALESCE(r.reply_name, 'No Following Event') AS second_event,
    r.reply_role AS second_event_role,
    r.reply_time AS second_event_time,
    CAST((epoch_us(r.reply_time) - epoch_us(r.created_at_timestamp)) // 1000000 AS BIGINT)
      AS time_diff_seconds,
    CASE WHEN r.reply_name IS NULL THEN 'No Influencer Response' ELSE 'Influencer answered' END
      AS influencer_response_status
  FROM replies r
  LEFT JOIN home h ON h.user_id = r.creator_id
  LEFT JOIN locations l ON l.id = h.location_id
  WHERE r.reply_name IS NULL OR r.reply_role = 'Influencer'
),
e AS (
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
pay AS (SELECT DISTINCT * FROM payments),
ok AS (SELECT id, role_id FROM users WHERE deleted_at IS NULL AND is_test IS FALSE),
ledger AS (
  SELECT p.transaction_id, CAST(timezone('UTC', p.created_at) AS DATE) AS transaction_date,
         p.from_user_id AS user_id, 'brand' AS role_type, p.service_fee AS revenue,
         p.to_user_id AS counterparty_id
  FROM pay p JOIN ok f ON f.id = p.from_user_id JOIN ok t ON t.id = p.to_user_id
  WHERE substr(p.transaction_id, 1, 2) IN ('ch', 'py', 'pi') AND p.service_fee > 0 AND f.role_id = 2
  UNION ALL
  SELECT p.transaction_id, CAST(timezone('UTC', p.created_at) AS DATE), p.to_user_id, 'creator',
         p.creator_service_fee, p.from_user_id
  FROM pay p JOIN ok f ON f.id = p.from_user_id JOIN ok t ON t.id = p.to_user_id
  WHERE substr(p.transaction_id, 1, 2) = 'tr' AND p.creator_service_fee > 0 AND t.role_id IN (1, 3)
),
resp AS (
  SELECT creator_id AS uid, COUNT(*) AS threads,
    COUNT(*) FILTER (WHERE influencer_response_status = 'Influencer answered') AS answered,
    list_sort(list(CASE WHEN influencer_response_status = 'Influencer answered' THEN time_diff_seconds END) FILTER (WHERE CASE WHEN influencer_response_status = 'Influencer answered' THEN time_diff_seconds END IS NOT NULL))[CAST(ceil(COUNT(CASE WHEN influencer_response_status = 'Influencer answered' THEN time_diff_seconds END) * 0.5) AS INTEGER)] AS median_delay
  FROM f GROUP BY creator_id
),
fees AS (
  SELECT user_id AS uid, SUM(revenue) AS creator_fees, COUNT(DISTINCT transaction_date) AS paid_days
  FROM ledger WHERE role_type = 'creator' GROUP BY user_id
),
posts AS (
  SELECT user_id AS uid, COUNT(DISTINCT media_id) AS posts, MAX(post_engagement_rate) AS best_rate
  FROM e GROUP BY user_id
)
SELECT u.id AS user_id,
  CAST(COALESCE(r.threads, 0) AS BIGINT) AS threads,
  CAST(COALESCE(r.answered, 0) AS BIGINT) AS answered,
  CAST(r.median_delay AS BIGINT) AS median_delay_seconds,
  CAST(COALESCE(fe.creator_fees, 0) AS DECIMAL(28, 2)) AS creator_fees,
  CAST(COALESCE(fe.paid_days, 0) AS BIGINT) AS paid_days,
  CAST(COALESCE(po.posts, 0) AS BIGINT) AS posts,
  po.best_rate
FROM users u
LEFT JOIN resp r ON r.uid = u.id
LEFT JOIN fees fe ON fe.uid = u.id
LEFT JOIN posts po ON po.uid = u.id
WHERE u.role_id IN (1, 3) AND (r.uid IS NOT NULL OR fe.uid IS NOT NULL OR po.uid IS NOT NULL)
