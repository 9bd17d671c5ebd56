-- Silver drivers: latest delivery per driverId, trimmed, display name, markers nulled.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY driverId
      ORDER BY ingestion_date DESC, driverRef DESC NULLS LAST, number DESC NULLS LAST,
               code DESC NULLS LAST, forename DESC NULLS LAST, surname DESC NULLS LAST,
               dob DESC NULLS LAST, nationality DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM drivers
), cleaned AS (
  SELECT driverId AS driver_id, trim(driverRef, ' ') AS driver_ref, number,
         trim(code, ' ') AS code, dob, trim(nationality, ' ') AS nationality, ingestion_date,
         trim(forename, ' ') || ' ' || trim(surname, ' ') AS driver_name
  FROM ranked WHERE rn = 1
)
SELECT driver_id,
       CASE WHEN driver_ref = '\N' THEN NULL ELSE driver_ref END AS driver_ref,
       number,
       CASE WHEN code = '\N' THEN NULL ELSE code END AS code,
       dob,
       CASE WHEN nationality = '\N' THEN NULL ELSE nationality END AS nationality,
       ingestion_date,
       CASE WHEN driver_name = '\N' THEN NULL ELSE driver_name END AS driver_name
FROM cleaned
