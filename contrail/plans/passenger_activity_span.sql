SELECT passengerId, count(*) AS legs, count(DISTINCT flightId) AS flights,
       min("date") AS firstDate, max("date") AS lastDate
FROM legs
GROUP BY passengerId
