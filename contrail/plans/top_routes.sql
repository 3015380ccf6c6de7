WITH routes AS (
  SELECT lower(trim("from")) AS origin, lower(trim("to")) AS destination,
         count(DISTINCT flightId) AS flights, count(*) AS legs
  FROM legs
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, legs DESC, origin ASC, destination ASC) AS INTEGER) AS "rank",
       origin, destination, flights, legs
FROM routes
WHERE origin IS NOT NULL AND destination IS NOT NULL
ORDER BY "rank"
LIMIT 10
