WITH records AS (
  SELECT passengerId, flightId, nullif(lower(trim("from", ' ')), '') AS "from",
         nullif(lower(trim("to", ' ')), '') AS "to", "date"
  FROM legs
  WHERE passengerId IS NOT NULL AND flightId IS NOT NULL
), origins AS (
  SELECT flightId, "from" FROM records WHERE "from" IS NOT NULL GROUP BY flightId, "from"
  QUALIFY row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, "from") = 1
), destinations AS (
  SELECT flightId, "to" FROM records WHERE "to" IS NOT NULL GROUP BY flightId, "to"
  QUALIFY row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, "to") = 1
), dates AS (
  SELECT flightId, "date" FROM records WHERE "date" IS NOT NULL GROUP BY flightId, "date"
  QUALIFY row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, "date") = 1
), clean AS (
  SELECT * FROM (SELECT DISTINCT passengerId, flightId FROM records)
  JOIN origins USING (flightId) JOIN destinations USING (flightId) JOIN dates USING (flightId)
), flagged AS (
  SELECT *, CASE WHEN lag("to") OVER w = "from" AND date_diff('day', lag("date") OVER w, "date") <= 1
                  AND lag("from") OVER w <> "to" THEN 0 ELSE 1 END AS starts
  FROM clean WINDOW w AS (PARTITION BY passengerId ORDER BY "date", flightId)
), placed AS (
  SELECT *, sum(starts) OVER (PARTITION BY passengerId ORDER BY "date", flightId) AS journey FROM flagged
)
SELECT passengerId, CAST(journey AS BIGINT) AS journey, count(*) AS legs,
       first("from" ORDER BY "date", flightId) AS "from", last("to" ORDER BY "date", flightId) AS "to",
       min("date") AS firstDate, max("date") AS lastDate
FROM placed GROUP BY passengerId, journey
