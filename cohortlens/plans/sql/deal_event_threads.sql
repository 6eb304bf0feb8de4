-- Deal events since 2024 with actor role, thread key and position in the thread.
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
)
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
