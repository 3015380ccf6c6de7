SELECT a.flightId, a.passengerId AS firstPassengerId, b.passengerId AS secondPassengerId,
       a."date" AS firstDate, b."date" AS secondDate
FROM legs a
JOIN legs b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
