SELECT passengerId, count(DISTINCT lower(trim("to"))) AS countries
FROM legs
GROUP BY passengerId
