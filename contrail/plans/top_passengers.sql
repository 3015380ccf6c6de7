SELECT passengerId, count(*) AS totalFlights
FROM legs
GROUP BY passengerId
ORDER BY totalFlights DESC, passengerId ASC NULLS LAST
LIMIT 100
