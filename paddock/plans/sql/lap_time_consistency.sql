-- Lap count, mean, sample deviation and best lap per driver and race, lap 1 left out.
WITH laps AS ({{silver_lap_times}})
SELECT race_id, driver_id, count(*) AS laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms, min(milliseconds) AS best_ms
FROM laps WHERE lap <> 1 AND milliseconds IS NOT NULL GROUP BY race_id, driver_id
