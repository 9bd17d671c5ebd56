-- Silver results: latest delivery per resultId, then the lowest result id per race and driver.
WITH latest AS (
  SELECT *, row_number() OVER (
      PARTITION BY resultId
      ORDER BY ingestion_date DESC, raceId DESC NULLS LAST, driverId DESC NULLS LAST,
               constructorId DESC NULLS LAST, number DESC NULLS LAST, grid DESC NULLS LAST,
               position DESC NULLS LAST, positionText DESC NULLS LAST,
               positionOrder DESC NULLS LAST, points DESC NULLS LAST, laps DESC NULLS LAST,
               time DESC NULLS LAST, milliseconds DESC NULLS LAST, fastestLap DESC NULLS LAST,
               rank DESC NULLS LAST, fastestLapTime DESC NULLS LAST,
               fastestLapSpeed DESC NULLS LAST, statusId DESC NULLS LAST) AS rn
  FROM results
), per_pair AS (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) AS pair_rn
  FROM latest WHERE rn = 1
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position,
       nullif(trim(positionText, ' '), '\N') AS position_text, positionOrder AS position_order,
       points, laps, nullif(time, '\N') AS time, milliseconds, fastestLap AS fastest_lap, rank,
       nullif(fastestLapTime, '\N') AS fastest_lap_time,
       nullif(fastestLapSpeed, '\N') AS fastest_lap_speed, statusId AS status_id, ingestion_date
FROM per_pair WHERE pair_rn = 1
