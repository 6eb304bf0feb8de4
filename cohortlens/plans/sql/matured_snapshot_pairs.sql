-- Post snapshots paired with the author's account snapshots of the same UTC date, ages 7-90.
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
)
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
