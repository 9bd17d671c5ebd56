-- Laps at position 1 per driver and race.
WITH laps AS ({{silver_lap_times}})
SELECT race_id, driver_id, count(*) AS laps_led, min(lap) AS first_led, max(lap) AS last_led
FROM laps WHERE position = 1 GROUP BY race_id, driver_id
