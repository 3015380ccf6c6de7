SELECT passengerId,
       count(DISTINCT {'f': firstName, 'l': lastName}) AS variants,
       count(*) AS "rows"
FROM passengers
WHERE passengerId IS NOT NULL
GROUP BY passengerId
HAVING count(DISTINCT {'f': firstName, 'l': lastName}) >= 2
