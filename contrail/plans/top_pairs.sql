WITH pairs AS (
  SELECT a.passengerId AS firstPassengerId, b.passengerId AS secondPassengerId,
         count(*) AS totalFlightsTogether
  FROM legs a
JOIN legs b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (
         ORDER BY totalFlightsTogether DESC, firstPassengerId ASC, secondPassengerId ASC) AS INTEGER) AS "rank",
       firstPassengerId, secondPassengerId, totalFlightsTogether
FROM pairs
ORDER BY "rank"
LIMIT 100
