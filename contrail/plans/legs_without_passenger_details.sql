SELECT l.passengerId, count(*) AS legs
FROM legs AS l
WHERE l.passengerId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM passengers AS p WHERE p.passengerId = l.passengerId)
GROUP BY l.passengerId
