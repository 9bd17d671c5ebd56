-- Silver lap times: latest delivery per race, driver and lap; a missing-marker time becomes NULL.
WITH latest AS (
  SELECT *, row_number() OVER (
      PARTITION BY raceId, driverId, lap
      ORDER BY ingestion_date DESC, position DESC NULLS LAST, time DESC NULLS LAST,
               milliseconds DESC NULLS LAST) AS rn
  FROM lap_times
)
SELECT raceId AS race_id, driverId AS driver_id, lap, position, nullif(time, '\N') AS time,
       milliseconds, ingestion_date
FROM latest WHERE rn = 1
