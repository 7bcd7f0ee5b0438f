WITH above AS (
    SELECT city, state, pollutant, measurement_date, round(avg(value), 10) AS level
    FROM ${placed_facts} JOIN pollutants USING (pollutant)
    GROUP BY ALL HAVING level > max(daily_limit)),
starts AS (
    SELECT *, lag(measurement_date) OVER series IS DISTINCT FROM measurement_date - 1 AS opens
    FROM above WINDOW series AS (PARTITION BY city, state, pollutant ORDER BY measurement_date)),
spells AS (
    SELECT *, max(measurement_date) FILTER (opens) OVER so_far AS start_date
    FROM starts WINDOW so_far AS (PARTITION BY city, state, pollutant ORDER BY measurement_date))
SELECT city, state, pollutant, start_date, max(measurement_date) AS end_date, count(*) AS days,
       avg(level) AS avg_value, max(level) AS peak_value
FROM spells
GROUP BY ALL
HAVING count(*) >= 3
