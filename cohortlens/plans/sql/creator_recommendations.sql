-- Similarity of each two creators over the brands that hired both, summed over a brand's creators.
WITH h AS (
  SELECT DISTINCT brand_id AS b, creator_id AS c FROM ({repeat_collaborations})
  WHERE creator_id IN (SELECT id FROM users WHERE role_id IN (1, 3))
),
n AS (SELECT c, COUNT(*) AS n FROM h GROUP BY c),
s AS (
  SELECT x.c AS one, y.c AS two, COUNT(*) / sqrt(ANY_VALUE(nx.n) * ANY_VALUE(ny.n)) AS s
  FROM h x JOIN h y ON y.b = x.b AND y.c <> x.c JOIN n nx ON nx.c = x.c JOIN n ny ON ny.c = y.c GROUP BY x.c, y.c
),
r AS (
  SELECT h.b, s.two AS c, ROUND(SUM(s.s), 6) AS score FROM h JOIN s ON s.one = h.c
  WHERE NOT EXISTS (SELECT 1 FROM h own WHERE own.b = h.b AND own.c = s.two)
  GROUP BY h.b, s.two
)
SELECT b AS brand_id, CAST(ROW_NUMBER() OVER (PARTITION BY b ORDER BY score DESC, c) AS INTEGER) AS rank,
  c AS creator_id, score
FROM r WHERE score > 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY b ORDER BY score DESC, c) <= 10
