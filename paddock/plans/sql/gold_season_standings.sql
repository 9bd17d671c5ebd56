-- Season 2024 driver standings by display name, in countback order.
WITH silver_results AS ({{silver_results}}),
     silver_sprint_results AS ({{silver_sprint_results}}),
     silver_races AS ({{silver_races}}),
     silver_drivers AS ({{silver_drivers}}),
     points AS (
  SELECT coalesce(r.race_id, s.race_id) AS race_id, coalesce(r.driver_id, s.driver_id) AS driver_id,
         CAST(r.points + coalesce(s.points, 0) AS FLOAT) AS points, r.position AS race_position
  FROM silver_results r FULL OUTER JOIN silver_sprint_results s
    ON r.race_id = s.race_id AND r.driver_id = s.driver_id
), totals AS (
  SELECT d.driver_name, sum(CAST(p.points AS DOUBLE)) AS points,
         count(*) FILTER (WHERE p.race_position = 1) AS wins,
         count(*) FILTER (WHERE p.race_position = 2) AS seconds,
         count(*) FILTER (WHERE p.race_position = 3) AS thirds
  FROM points p JOIN silver_races ra ON p.race_id = ra.race_id
                JOIN silver_drivers d ON p.driver_id = d.driver_id
  WHERE ra.year = 2024
  GROUP BY d.driver_name
)
SELECT CAST(row_number() OVER (ORDER BY points DESC NULLS LAST, wins DESC, seconds DESC,
                                        thirds DESC, driver_name ASC NULLS LAST) AS INTEGER)
         AS standing,
       driver_name, points, wins, wins + seconds + thirds AS podiums
FROM totals
