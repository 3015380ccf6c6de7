WITH feed AS (
  SELECT msg_id, min(sent_at) AS sent_at,
         first(passengerId ORDER BY sent_at) AS passengerId,
         first("date" ORDER BY sent_at) AS "date"
  FROM leg_feed
  GROUP BY msg_id
), delayed AS (
  SELECT *, epoch_us(sent_at) - epoch_us(CAST("date" + INTERVAL 8 DAY AS TIMESTAMP)) AS delay FROM feed
)
SELECT "date", CAST(delay // 604800000000 AS INTEGER) AS weeksLate,
       count(*) AS messages, count(DISTINCT passengerId) AS passengers
FROM delayed
WHERE "date" IS NULL OR delay >= 0
GROUP BY ALL
