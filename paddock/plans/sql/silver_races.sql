-- Silver races: latest delivery per raceId with race and session start timestamps.
WITH latest AS (
  SELECT *, row_number() OVER (
      PARTITION BY raceId
      ORDER BY ingestion_date DESC, year DESC NULLS LAST, round DESC NULLS LAST,
               circuitId DESC NULLS LAST, name DESC NULLS LAST, date DESC NULLS LAST,
               time DESC NULLS LAST, url DESC NULLS LAST, fp1_date DESC NULLS LAST,
               fp1_time DESC NULLS LAST, fp2_date DESC NULLS LAST, fp2_time DESC NULLS LAST,
               fp3_date DESC NULLS LAST, fp3_time DESC NULLS LAST, quali_date DESC NULLS LAST,
               quali_time DESC NULLS LAST, sprint_date DESC NULLS LAST,
               sprint_time DESC NULLS LAST) AS rn
  FROM races
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_cast(date AS DATE) END AS race_day
  FROM latest WHERE rn = 1
)
SELECT raceId AS race_id, year, round, circuitId AS circuit_id,
       nullif(trim(name, ' '), '\N') AS name, nullif(date, '\N') AS date,
       nullif(time, '\N') AS time, fp1_date, nullif(fp1_time, '\N') AS fp1_time,
       fp2_date, nullif(fp2_time, '\N') AS fp2_time, fp3_date, nullif(fp3_time, '\N') AS fp3_time,
       quali_date, nullif(quali_time, '\N') AS quali_time, sprint_date,
       nullif(sprint_time, '\N') AS sprint_time, ingestion_date,
       {{start:race_day,time}} AS "timestamp",
       {{start:fp1_date,fp1_time}} AS fp1_timestamp,
       {{start:fp2_date,fp2_time}} AS fp2_timestamp,
       {{start:fp3_date,fp3_time}} AS fp3_timestamp,
       {{start:sprint_date,sprint_time}} AS sprint_timestamp
FROM typed
