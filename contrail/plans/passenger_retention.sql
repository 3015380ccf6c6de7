WITH active AS (
  SELECT DISTINCT "passengerId" AS passenger, CAST(date_trunc('month', date) AS DATE) AS month
  FROM legs
  WHERE "passengerId" IS NOT NULL AND date IS NOT NULL
),
first_months AS (SELECT passenger, min(month) AS cohort FROM active GROUP BY passenger)
SELECT
  cohort,
  CAST(date_diff('month', cohort, month) AS INTEGER) AS "monthsLater",
  count(*) AS passengers
FROM active JOIN first_months USING (passenger)
GROUP BY ALL
