-- Daily retention of creators per registration date and flavour of their first deal's campaign.
WITH days AS ({user_daily_activity}),
links AS (
  SELECT DISTINCT COALESCE(TRY_CAST(event_prop_creator_id AS DECIMAL(38, 9)), TRY_CAST(user_id AS DECIMAL(38, 9))) AS u,
    TRY_CAST(event_prop_lwt_id AS DECIMAL(38, 9)) AS deal
  FROM app_events
  WHERE event_name IN ('SEND_LWT_OFFER__SUCCESS', 'SEND_LWT_OFFER_ACCEPTED__SUCCESS',
    'ACCEPT_LWT_OFFER__SUCCESS', 'DECLINE_LWT_OFFER__SUCCESS', 'SEND_LWT_NEGOTIATION__SUCCESS',
    'SEND_LWT_APPLICATION__SUCCESS', 'LWT_CHAT_SCREEN_TEXT_INPUT_SEND', 'SEND_LWT_DRAFT__SUCCESS',
    'POST_DELIVERED__SUCCESS', 'RECEIVE_PAID_LWT__SUCCESS')
),
first_deal AS (
  SELECT l.u, d.parent_job_id FROM links l JOIN deals d ON d.id = l.deal WHERE d.deleted_at IS NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY l.u ORDER BY d.created_at, d.id) = 1
),
m AS (
  SELECT DISTINCT u.id, CAST(timezone('UTC', u.created_at) AS DATE) AS r, c.flavour_id AS f
  FROM users u LEFT JOIN first_deal d ON d.u = u.id LEFT JOIN campaign_flavours c ON c.campaign_id = d.parent_job_id
  WHERE u.role_id IN (1, 3) AND u.deleted_at IS NULL AND u.is_test IS NOT TRUE
),
spine AS (
  SELECT r, f, n, CAST(unnest(range(0, DATE '2024-06-30' - r + 1)) AS INTEGER) AS day
  FROM (SELECT r, f, COUNT(*) AS n FROM m GROUP BY r, f)
),
seen AS (
  SELECT m.r, m.f, days.activity_date - m.r AS day, COUNT(*) AS n FROM m JOIN days ON days.user_id = m.id GROUP BY ALL
)
SELECT s.r AS registration_date, s.f AS flavour_id, s.day AS days_since_registered, s.n AS eligible_users,
  COALESCE(seen.n, 0) AS retained_users, COALESCE(seen.n, 0) / s.n AS retention_rate
FROM spine s LEFT JOIN seen ON seen.r = s.r AND seen.f IS NOT DISTINCT FROM s.f AND seen.day = s.day
