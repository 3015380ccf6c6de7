SELECT passengerId, count(*) AS totalFlights
FROM legs
GROUP BY passengerId
