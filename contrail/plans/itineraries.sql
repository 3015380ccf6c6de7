SELECT passengerId,
       row_number() OVER (
         PARTITION BY passengerId
         ORDER BY "date" ASC NULLS FIRST, flightId ASC NULLS FIRST, "to" ASC NULLS FIRST, "from" ASC NULLS FIRST
       ) AS seq,
       flightId, "from", "to", "date"
FROM legs
