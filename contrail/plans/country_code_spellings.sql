SELECT spelling, lower(trim(spelling)) AS normalized, count(*) AS uses
FROM (SELECT "from" AS spelling FROM legs UNION ALL SELECT "to" AS spelling FROM legs) AS codes
WHERE spelling IS NOT NULL AND lower(trim(spelling)) <> spelling
GROUP BY spelling
