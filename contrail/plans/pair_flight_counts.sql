SELECT a.passengerId AS firstPassengerId, b.passengerId AS secondPassengerId,
       count(*) AS totalFlightsTogether
FROM legs a
JOIN legs b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
GROUP BY 1, 2
