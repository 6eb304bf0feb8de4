-- Seconds from each deal's first offer to its first acceptance, delivery and payment after it.
WITH ev AS (
  SELECT TRY_CAST(TRY_CAST(event_prop_lwt_id AS DECIMAL(38, 9)) AS BIGINT) AS deal_id,
         TRY_CAST(event_prop_lwt_id AS DECIMAL(38, 9)) AS num, event_name, created_at_timestamp AS t
  FROM app_events
),
whole AS (SELECT * FROM ev WHERE num IS NOT NULL AND num = floor(num)),
offers AS (
  SELECT deal_id, MIN(t) AS offer_at FROM whole
  WHERE event_name = 'SEND_LWT_OFFER__SUCCESS' GROUP BY deal_id
)
SELECT o.deal_id, o.offer_at,
  CAST((epoch_us(MIN(w.t) FILTER (WHERE w.event_name = 'ACCEPT_LWT_OFFER__SUCCESS')) - epoch_us(o.offer_at)) // 1000000 AS BIGINT) AS accept_seconds,
  CAST((epoch_us(MIN(w.t) FILTER (WHERE w.event_name = 'POST_DELIVERED__SUCCESS')) - epoch_us(o.offer_at)) // 1000000 AS BIGINT) AS deliver_seconds,
  CAST((epoch_us(MIN(w.t) FILTER (WHERE w.event_name = 'RECEIVE_PAID_LWT__SUCCESS')) - epoch_us(o.offer_at)) // 1000000 AS BIGINT) AS paid_seconds
FROM offers o LEFT JOIN whole w ON w.deal_id = o.deal_id AND w.t >= o.offer_at
GROUP BY o.deal_id, o.offer_at
