SELECT CAST(month("date") AS INTEGER) AS "month", count(*) AS legs,
       count(DISTINCT passengerId) AS passengers
FROM legs
GROUP BY 1
