WITH feed AS (
  SELECT msg_id, min(sent_at) AS sent_at,
         first(passengerId ORDER BY sent_at) AS passengerId,
         first(flightId ORDER BY sent_at) AS flightId,
         first("from" ORDER BY sent_at) AS "from",
         first("to" ORDER BY sent_at) AS "to",
         first("date" ORDER BY sent_at) AS "date"
  FROM leg_feed
  GROUP BY msg_id
),
counts AS (
  SELECT passengerId, count(*) AS totalFlights FROM feed GROUP BY passengerId
), top AS (
  SELECT * FROM counts ORDER BY totalFlights DESC, passengerId ASC NULLS LAST LIMIT 100
)
SELECT t.passengerId, t.totalFlights, p.firstName, p.lastName
FROM top AS t
JOIN passengers AS p ON t.passengerId = p.passengerId
ORDER BY t.totalFlights DESC, t.passengerId ASC
