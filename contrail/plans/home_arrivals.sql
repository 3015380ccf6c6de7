SELECT passengerId, flightId, "from", "to", "date"
FROM legs
WHERE lower("to") = 'uk'
