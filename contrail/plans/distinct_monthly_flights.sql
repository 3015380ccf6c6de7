SELECT DISTINCT CAST(month("date") AS INTEGER) AS "month", flightId
FROM legs
