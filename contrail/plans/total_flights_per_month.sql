SELECT CAST(m AS INTEGER) AS "month", count(*) AS totalFlights
FROM (SELECT DISTINCT month("date") AS m, flightId FROM legs) AS d
GROUP BY m
ORDER BY m ASC NULLS FIRST
