WITH flagged AS (
  SELECT passengerId, "date", flightId, "to", "from",
         coalesce(lower("to") = 'fr', false) AS home
  FROM legs
), numbered AS (
  SELECT passengerId, "date", home,
         sum(CAST(home AS BIGINT)) OVER (
           PARTITION BY passengerId
           ORDER BY "date" ASC NULLS FIRST, flightId ASC NULLS FIRST, "to" ASC NULLS FIRST, "from" ASC NULLS FIRST
           ROWS UNBOUNDED PRECEDING) AS island
  FROM flagged
), runs AS (
  SELECT passengerId, island, count(*) FILTER (WHERE NOT home) AS run,
         min("date") FILTER (WHERE NOT home) AS firstDate,
         max("date") FILTER (WHERE NOT home) AS lastDate
  FROM numbered
  GROUP BY passengerId, island
)
SELECT passengerId, CAST(greatest(max(run), 1) AS BIGINT) AS longestRun
FROM runs
GROUP BY passengerId
