-- First brand move per deal thread, the reply that counts and its delay, written with
-- self-joins on (thread, position) instead of successor lookups.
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
