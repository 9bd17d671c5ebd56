-- Silver sprint results: latest delivery per sprintResultId, trimmed, markers nulled.
WITH latest AS (
  SELECT *, row_number() OVER (
      PARTITION BY sprintResultId
      ORDER BY ingestion_date DESC, raceId DESC NULLS LAST, driverId DESC NULLS LAST,
               constructorId DESC NULLS LAST, number DESC NULLS LAST, grid DESC NULLS LAST,
               position DESC NULLS LAST, positionText DESC NULLS LAST,
               positionOrder DESC NULLS LAST, points DESC NULLS LAST, laps DESC NULLS LAST,
               time DESC NULLS LAST, milliseconds DESC NULLS LAST, fastestLap DESC NULLS LAST,
               fastestLapTime DESC NULLS LAST, statusId DESC NULLS LAST) AS rn
  FROM sprint_results
)
SELECT sprintResultId AS sprint_result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position,
       nullif(trim(positionText, ' '), '\N') AS position_text, positionOrder AS position_order,
       points, laps, nullif(time, '\N') AS time, milliseconds, fastestLap AS fastest_lap,
       nullif(fastestLapTime, '\N') AS fastest_lap_time, statusId AS status_id, ingestion_date
FROM latest WHERE rn = 1
