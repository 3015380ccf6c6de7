WITH p AS (
  SELECT passengerId, firstName AS f, lastName AS l,
         lower(trim(regexp_replace(firstName, '\s+', ' ', 'g'))) AS pf,
         lower(trim(regexp_replace(lastName, '\s+', ' ', 'g'))) AS pl
  FROM passengers
  WHERE passengerId IS NOT NULL
)
SELECT passengerId, pf AS firstName, pl AS lastName,
       count(DISTINCT {'f': f, 'l': l}) AS spellings, count(*) AS "rows"
FROM p
GROUP BY passengerId, pf, pl
HAVING count(DISTINCT {'f': f, 'l': l}) >= 2
