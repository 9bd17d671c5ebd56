-- Silver pit stops: latest delivery per race, driver and stop; missing markers become NULL.
WITH latest AS (
  SELECT *, row_number() OVER (
      PARTITION BY raceId, driverId, stop
      ORDER BY ingestion_date DESC, lap DESC NULLS LAST, time DESC NULLS LAST,
               duration DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
  FROM pit_stops
)
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, nullif(time, '\N') AS time,
       nullif(duration, '\N') AS duration, milliseconds, ingestion_date
FROM latest WHERE rn = 1
