SELECT 'passengerId' AS "column", count(*) FILTER (WHERE passengerId IS NULL) AS nulls, count(*) AS "rows" FROM legs
UNION ALL SELECT 'flightId', count(*) FILTER (WHERE flightId IS NULL), count(*) FROM legs
UNION ALL SELECT 'from', count(*) FILTER (WHERE "from" IS NULL), count(*) FROM legs
UNION ALL SELECT 'to', count(*) FILTER (WHERE "to" IS NULL), count(*) FROM legs
UNION ALL SELECT 'date', count(*) FILTER (WHERE "date" IS NULL), count(*) FROM legs
