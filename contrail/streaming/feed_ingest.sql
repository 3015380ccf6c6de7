WITH feed AS (
  SELECT msg_id, min(sent_at) AS sent_at,
         first(passengerId ORDER BY sent_at) AS passengerId,
         first(flightId ORDER BY sent_at) AS flightId,
         first("from" ORDER BY sent_at) AS "from",
         first("to" ORDER BY sent_at) AS "to",
         first("date" ORDER BY sent_at) AS "date"
  FROM leg_feed
  GROUP BY msg_id
)
SELECT msg_id, sent_at, passengerId, flightId, "from", "to", "date" FROM feed
