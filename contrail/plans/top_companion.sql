WITH pairs AS (
  SELECT a.passengerId AS p, b.passengerId AS q, count(*) AS n
  FROM legs a
JOIN legs b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
  GROUP BY 1, 2
), directed AS (
  SELECT p AS passengerId, q AS otherId, n FROM pairs
  UNION ALL
  SELECT q AS passengerId, p AS otherId, n FROM pairs
), ranked AS (
  SELECT passengerId, otherId, n,
         row_number() OVER (PARTITION BY passengerId ORDER BY n DESC, otherId ASC) AS r
  FROM directed
)
SELECT passengerId, otherId AS companionId, n AS totalFlightsTogether
FROM ranked
WHERE r = 1
