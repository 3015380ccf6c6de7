SELECT flightId, count(DISTINCT "date") AS dates, min("date") AS firstDate,
       max("date") AS lastDate, count(*) AS legs
FROM legs
WHERE flightId IS NOT NULL
GROUP BY flightId
HAVING count(DISTINCT "date") >= 2
