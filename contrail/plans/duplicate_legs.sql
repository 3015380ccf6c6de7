SELECT passengerId, flightId, "from", "to", "date", count(*) AS copies
FROM legs
GROUP BY ALL
HAVING count(*) >= 2
