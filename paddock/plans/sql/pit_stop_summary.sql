-- Stops and their total, shortest and longest durations per driver and race.
WITH stops AS ({{silver_pit_stops}})
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS shortest_ms, max(milliseconds) AS longest_ms
FROM stops GROUP BY race_id, driver_id
