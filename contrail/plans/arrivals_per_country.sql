SELECT lower(trim("to")) AS destination, count(*) AS legs,
       count(DISTINCT passengerId) AS passengers
FROM legs
GROUP BY 1
