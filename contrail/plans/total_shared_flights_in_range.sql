SELECT a.passengerId AS firstPassengerId, b.passengerId AS secondPassengerId,
       count(*) AS totalFlightsTogether, min(a."date") AS fromDate, max(a."date") AS toDate
FROM legs a
JOIN legs b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
WHERE a."date" > DATE '2017-01-01' AND a."date" < DATE '2017-02-01'
GROUP BY 1, 2
HAVING count(*) >= 3
