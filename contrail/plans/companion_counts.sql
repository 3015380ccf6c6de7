WITH pairs AS (
  SELECT a.passengerId AS p, b.passengerId AS q
  FROM legs a
JOIN legs b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
  GROUP BY 1, 2
  HAVING count(*) >= 3
)
SELECT passengerId, count(*) AS companions
FROM (SELECT p AS passengerId FROM pairs UNION ALL SELECT q AS passengerId FROM pairs) AS d
GROUP BY passengerId
