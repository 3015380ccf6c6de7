WITH counts AS (
  SELECT passengerId, count(*) AS totalFlights FROM legs GROUP BY passengerId
), top AS (
  SELECT * FROM counts ORDER BY totalFlights DESC, passengerId ASC NULLS LAST LIMIT 100
)
SELECT t.passengerId, t.totalFlights, p.firstName, p.lastName
FROM top AS t
JOIN passengers AS p ON t.passengerId = p.passengerId
ORDER BY t.totalFlights DESC, t.passengerId ASC
