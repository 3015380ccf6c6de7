WITH pairs AS (
  SELECT a.passengerId AS p, b.passengerId AS q
  FROM legs a
  JOIN legs b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
  GROUP BY 1, 2
  HAVING count(*) >= 3
), tri AS (
  SELECT x.p AS a, x.q AS b, y.q AS c
  FROM pairs AS x
  JOIN pairs AS y ON x.p = y.p AND x.q < y.q
  JOIN pairs AS z ON z.p = x.q AND z.q = y.q
), nodes AS (
  SELECT p AS n FROM pairs UNION SELECT q AS n FROM pairs
), counts AS (
  SELECT n, count(*) AS c
  FROM (SELECT a AS n FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) AS t
  GROUP BY n
)
SELECT nodes.n AS passengerId, coalesce(counts.c, 0) AS triangles
FROM nodes
LEFT JOIN counts ON nodes.n = counts.n
