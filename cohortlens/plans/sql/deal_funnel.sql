-- Per month of deal creation: live deals reaching each stage.
WITH stages AS (
  SELECT DISTINCT TRY_CAST(event_prop_lwt_id AS DECIMAL(38, 9)) AS deal, event_name
  FROM app_events
  WHERE event_name IN ('SEND_LWT_OFFER__SUCCESS', 'ACCEPT_LWT_OFFER__SUCCESS',
    'SEND_LWT_DRAFT__SUCCESS', 'POST_DELIVERED__SUCCESS', 'RECEIVE_PAID_LWT__SUCCESS')
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', d.created_at) AS DATE)) AS DATE) AS month,
  CAST(COUNT(*) AS BIGINT) AS deals,
  CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM stages s WHERE s.deal = d.id AND s.event_name = 'SEND_LWT_OFFER__SUCCESS')) AS BIGINT) AS offered,
  CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM stages s WHERE s.deal = d.id AND s.event_name = 'ACCEPT_LWT_OFFER__SUCCESS')) AS BIGINT) AS accepted,
  CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM stages s WHERE s.deal = d.id AND s.event_name = 'SEND_LWT_DRAFT__SUCCESS')) AS BIGINT) AS drafted,
  CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM stages s WHERE s.deal = d.id AND s.event_name = 'POST_DELIVERED__SUCCESS')) AS BIGINT) AS delivered,
  CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM stages s WHERE s.deal = d.id AND s.event_name = 'RECEIVE_PAID_LWT__SUCCESS')) AS BIGINT) AS paid
FROM deals d WHERE d.deleted_at IS NULL
GROUP BY CAST(date_trunc('month', CAST(timezone('UTC', d.created_at) AS DATE)) AS DATE)
