SELECT flightId, count(*) AS legs, count(DISTINCT passengerId) AS passengers,
       min("date") AS firstDate, max("date") AS lastDate
FROM legs
WHERE flightId IS NOT NULL
GROUP BY flightId
