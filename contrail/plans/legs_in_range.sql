SELECT passengerId, flightId, "from", "to", "date"
FROM legs
WHERE "date" > DATE '2017-01-01' AND "date" < DATE '2017-02-01'
