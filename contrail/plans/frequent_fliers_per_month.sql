WITH counts AS (
  SELECT CAST(month("date") AS INTEGER) AS "month", passengerId, count(*) AS totalFlights
  FROM legs
  WHERE passengerId IS NOT NULL AND "date" IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT "month",
         CAST(row_number() OVER (PARTITION BY "month" ORDER BY totalFlights DESC, passengerId ASC) AS INTEGER) AS "rank",
         passengerId, totalFlights
  FROM counts
)
SELECT * FROM ranked WHERE "rank" <= 10
