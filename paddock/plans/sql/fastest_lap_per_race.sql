-- The fastest timed lap of every race; ties give several rows.
WITH laps AS ({{silver_lap_times}}),
     best AS (SELECT race_id, min(milliseconds) AS ms FROM laps GROUP BY race_id)
SELECT l.race_id, l.driver_id, l.lap, l.milliseconds
FROM laps l JOIN best b ON l.race_id = b.race_id AND l.milliseconds = b.ms
