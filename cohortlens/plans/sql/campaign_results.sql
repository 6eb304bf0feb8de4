-- Per campaign: its deals, their posts and the sums of each post's highest counters.
WITH m AS (
  SELECT DISTINCT d.parent_job_id AS c, x.media_id AS m FROM deals d JOIN deal_media x ON x.lwt_id = d.id
  WHERE x.platform = 'tiktok'
),
peak AS (
  SELECT media_id AS m, MAX(play_count) AS p, MAX(like_count) AS l, MAX(comment_count) AS c, MAX(share_count) AS s,
    MAX(save) AS v FROM post_snapshots GROUP BY media_id
),
sums AS (
  SELECT m.c, COUNT(*) AS posts, COUNT(peak.m) AS measured, SUM(peak.p) AS p, SUM(peak.l) AS l, SUM(peak.c) AS co,
    SUM(peak.s) AS s, SUM(peak.v) AS v FROM m LEFT JOIN peak ON peak.m = m.m GROUP BY m.c
)
SELECT parent_job_id AS campaign_id, COUNT(*) AS deals,
  COUNT(*) FILTER (WHERE id IN (SELECT lwt_id FROM deal_media)) AS delivered_deals,
  COALESCE(ANY_VALUE(posts), 0) AS tiktok_posts, COALESCE(ANY_VALUE(measured), 0) AS measured_posts,
  (SELECT COUNT(DISTINCT s.user_id) FROM m JOIN post_snapshots s ON s.media_id = m.m WHERE m.c = parent_job_id) AS creators,
  COALESCE(CAST(ANY_VALUE(p) AS BIGINT), 0) AS plays, COALESCE(CAST(ANY_VALUE(l) AS BIGINT), 0) AS likes,
  COALESCE(CAST(ANY_VALUE(co) AS BIGINT), 0) AS comments, COALESCE(CAST(ANY_VALUE(s) AS BIGINT), 0) AS shares,
  COALESCE(CAST(ANY_VALUE(v) AS BIGINT), 0) AS saves
FROM deals LEFT JOIN sums ON sums.c = parent_job_id
GROUP BY parent_job_id
