-- Races, sprint weekends and first and last valid race date per season.
WITH s_races AS ({{silver_races}}),
     dated AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              THEN try_cast(date AS DATE) END AS d FROM s_races)
SELECT year, count(*) AS races, count(sprint_date) AS sprint_weekends,
       min(d) AS first_race, max(d) AS last_race
FROM dated GROUP BY year
