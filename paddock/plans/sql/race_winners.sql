-- Every position-1 result of a known race, with race name, date, driver and constructor.
WITH s_results AS ({{silver_results}}), s_races AS ({{silver_races}}),
     s_drivers AS ({{silver_drivers}})
SELECT r.race_id, ra.year, ra.name AS race_name, ra.date AS race_date, r.driver_id,
       d.driver_name, r.constructor_id
FROM s_results r JOIN s_races ra ON r.race_id = ra.race_id
LEFT JOIN s_drivers d ON r.driver_id = d.driver_id
WHERE r.position = 1
