SELECT CAST(y AS INTEGER) AS "year", CAST(m AS INTEGER) AS "month", count(*) AS totalFlights
FROM (SELECT DISTINCT year("date") AS y, month("date") AS m, flightId FROM legs) AS d
GROUP BY y, m
