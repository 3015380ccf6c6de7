SELECT CAST(year("date") AS INTEGER) AS "year", CAST(month("date") AS INTEGER) AS "month",
       count(DISTINCT passengerId) AS passengers
FROM legs
WHERE "date" IS NOT NULL
GROUP BY 1, 2
