SELECT passengerId, flightId, "from", "to", "date"
FROM legs
WHERE lower(trim("from")) = lower(trim("to"))
