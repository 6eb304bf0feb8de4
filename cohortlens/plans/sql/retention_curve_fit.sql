-- Power-law retention decay rate(d) = scale * d^-decay per follower tier: a least-squares
-- line through (ln d, ln rate) over days d >= 1 with some retention, each day weighted by
-- its eligible users, projected to 365 days past the last observed one. Days of a cohort
-- before the first date of the event log were not observed and are left out.
WITH r AS (
  WITH home AS (
    SELECT user_id, MAX(location_id) AS location_id
    FROM user_locations WHERE user_location_type_id = 1 GROUP BY user_id
  ),
  members AS (
    SELECT
      u.id AS user_id,
      CASE
        WHEN p.followers BETWEEN 0 AND 9999 THEN 'Nano'
        WHEN p.followers BETWEEN 10000 AND 99999 THEN 'Micro'
        WHEN p.followers BETWEEN 100000 AND 499999 THEN 'Mid'
        WHEN p.followers BETWEEN 500000 AND 999999 THEN 'Macro'
        WHEN p.followers >= 1000000 THEN 'Mega'
        ELSE 'No Social Media verified'
      END AS tier,
      CASE WHEN l.city IN ('Miami', 'Miami Beach', 'Doral', 'Hialeah', 'Homestead', 'CoralGables')
           THEN 'Miami-Dade County' ELSE 'Other City' END AS cities,
      CAST(timezone('UTC', u.created_at) AS DATE) AS reg
    FROM users u
    LEFT JOIN profile_insights p ON p.id = u.instagram_user_insights_id
    LEFT JOIN home h ON h.user_id = u.id
    LEFT JOIN locations l ON l.id = h.location_id
    WHERE u.role_id IN (1, 3) AND u.deleted_at IS NULL AND u.is_test IS NOT TRUE
  ),
  spine AS (
    SELECT user_id, tier, cities, reg, CAST(n AS INTEGER) AS n, reg + CAST(n AS INTEGER) AS day
    FROM (SELECT *, unnest(generate_series(0, DATE '2024-06-30' - reg)) AS n
          FROM members WHERE reg <= DATE '2024-06-30')
  ),
  ev AS (
    SELECT DISTINCT event_id,
      TRY_CAST(user_id AS DECIMAL(38, 9)) AS uid,
      CAST(timezone('UTC', created_at_timestamp) AS DATE) AS d,
      event_name,
      CAST(event_prop_session_length AS DECIMAL(38, 9)) AS len
    FROM app_events
    WHERE event_name IN ('Session Concluded', 'App Launched', 'HOME_TAB_SCREEN_VIEW',
      'JOB_LIST_SCREEN_VIEW', 'PREMIUM_BUTTON_CLICK', 'NAVIGATION_BAR_LWT_BUTTON_CLICK',
      'PROFILE_TAB_SCREEN_VIEW', 'WALLET_SCREEN_VIEW', 'LWTS_SCREEN_TAB_ITEM')
  ),
  act AS (
    SELECT uid, d,
      SUM(CASE WHEN event_name = 'Session Concluded' THEN 1 ELSE 0 END) AS sessions,
      SUM(len) AS total_len
    FROM ev GROUP BY uid, d
  )
  SELECT
    s.reg AS registration_date,
    s.n AS days_since_registered,
    s.tier AS eligible_instagram_tier,
    s.cities AS eligible_cities,
    CAST(COUNT(DISTINCT a.uid) AS BIGINT) AS retained_users,
    CAST(COUNT(DISTINCT s.user_id) AS BIGINT) AS eligible_users,
    CAST(SUM(COALESCE(a.sessions, 0)) AS BIGINT) AS sessions_number_of_retained_users,
    CAST(SUM(COALESCE(a.total_len, 0)) AS DECIMAL(38, 9)) AS daily_time_of_retained_users
  FROM spine s
  LEFT JOIN act a ON a.uid = s.user_id AND a.d = s.day
  GROUP BY s.reg, s.n, s.tier, s.cities
)
, pooled AS (
  SELECT eligible_instagram_tier AS tier, days_since_registered AS d,
         SUM(retained_users) AS k, SUM(eligible_users) AS e
  FROM r WHERE days_since_registered >= 1
    AND registration_date + days_since_registered >= (
      SELECT MIN(CAST(timezone('UTC', created_at_timestamp) AS DATE)) FROM app_events)
  GROUP BY eligible_instagram_tier, days_since_registered
), pts AS (
  SELECT tier, d, e, CAST(k AS DOUBLE) / e AS rate FROM pooled
), sums AS (
  SELECT tier,
    SUM(CASE WHEN rate > 0 THEN CAST(e AS DOUBLE) END) AS sw,
    SUM(CASE WHEN rate > 0 THEN e * ln(d) END) AS sx,
    SUM(CASE WHEN rate > 0 THEN e * ln(rate) END) AS sy,
    SUM(CASE WHEN rate > 0 THEN e * ln(d) * ln(d) END) AS sxx,
    SUM(CASE WHEN rate > 0 THEN e * ln(d) * ln(rate) END) AS sxy,
    SUM(CASE WHEN rate > 0 THEN e * ln(rate) * ln(rate) END) AS syy,
    COUNT(*) FILTER (WHERE rate > 0) AS fit_days,
    MAX(d) AS last_day
  FROM pts GROUP BY tier
), centred AS (
  SELECT tier, sw, sx, sy, fit_days, last_day,
    sxx - sx * sx / sw AS sxx_c, sxy - sx * sy / sw AS sxy_c, syy - sy * sy / sw AS syy_c
  FROM sums
), slopes AS (
  SELECT *, CASE WHEN fit_days >= 2 AND sxx_c <> 0 THEN sxy_c / sxx_c END AS slope FROM centred
), fits AS (
  SELECT tier, exp((sy - slope * sx) / sw) AS scale, -slope AS decay,
    CAST(fit_days AS INTEGER) AS fit_days,
    CASE WHEN slope IS NOT NULL AND syy_c > 0 THEN sxy_c * sxy_c / (sxx_c * syy_c) END AS r_squared,
    last_day
  FROM slopes
), days AS (
  SELECT *, CAST(unnest(generate_series(1, last_day + 365)) AS INTEGER) AS day FROM fits
)
SELECT
  x.tier AS instagram_tier,
  x.day AS days_since_registered,
  CAST(COALESCE(p.e, 0) AS BIGINT) AS eligible_users,
  p.rate AS observed_rate,
  CASE WHEN x.scale * pow(CAST(x.day AS DOUBLE), -x.decay) IS NOT NULL
       THEN LEAST(x.scale * pow(CAST(x.day AS DOUBLE), -x.decay), 1.0) END AS fitted_rate,
  x.scale, x.decay, x.fit_days, x.r_squared
FROM days x
LEFT JOIN pts p ON p.tier IS NOT DISTINCT FROM x.tier AND p.d = x.day
