-- Complete weeks of each brand since its first fee, and in how many of them it paid again.
WITH e AS (SELECT user_id, transaction_date AS d FROM ({fee_revenue_ledger}) WHERE role_type = 'brand'),
f AS (SELECT user_id, MIN(d) AS f FROM e GROUP BY user_id),
w AS (
  SELECT user_id, f, CAST(unnest(range(0, 400)) AS INTEGER) AS n FROM f
)
SELECT f - CAST(dayofweek(f) AS INTEGER) AS first_fee_week, n AS week_number, COUNT(*) AS eligible_brands,
  COUNT(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM e WHERE e.user_id = w.user_id AND e.d >= f + 7 * n AND e.d < f + 7 * n + 7)) AS returning_brands,
  AVG(CASE WHEN EXISTS (
    SELECT 1 FROM e WHERE e.user_id = w.user_id AND e.d >= f + 7 * n AND e.d < f + 7 * n + 7)
    THEN 1.0 ELSE 0.0 END) AS return_rate
FROM w WHERE f + 7 * n + 7 <= DATE '2024-06-30'
GROUP BY 1, 2
