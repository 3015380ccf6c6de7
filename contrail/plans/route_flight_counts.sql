SELECT lower(trim("from")) AS origin, lower(trim("to")) AS destination,
       count(DISTINCT flightId) AS flights, count(*) AS legs
FROM legs
GROUP BY 1, 2
