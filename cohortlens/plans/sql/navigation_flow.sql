-- Events of each user in order, cut into visits where more than 30 minutes pass.
WITH e AS (
  SELECT DISTINCT event_id, user_id, event_name, created_at_timestamp AS t FROM app_events WHERE user_id IS NOT NULL
),
n AS (
  SELECT user_id, event_name AS a,
    LAG(event_name) OVER w AS before, t - LAG(t) OVER w <= INTERVAL 30 MINUTE AS joined,
    LEAD(t) OVER w - t <= INTERVAL 30 MINUTE AS goes_on
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY t, event_id)
),
m AS (
  SELECT user_id, CASE WHEN joined THEN before END AS from_event, a AS to_event FROM n
  UNION ALL
  SELECT user_id, a, NULL FROM n WHERE goes_on IS NOT TRUE
)
SELECT from_event, to_event, COUNT(*) AS transitions, COUNT(DISTINCT user_id) AS users,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_event) AS from_share
FROM m GROUP BY from_event, to_event
