WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, pollutant, location_id, ${month_start} AS month_start,
           avg(ln(value)) AS level,
           CAST(0 AS DOUBLE) AS month_effect, CAST(0 AS DOUBLE) AS station_effect
    FROM measurements WHERE value > 0 GROUP BY ALL
    UNION ALL
    SELECT *, avg(level - month_effect) OVER (PARTITION BY pollutant, location_id)
    FROM (SELECT sweep + 1, pollutant, location_id, month_start, level,
                 avg(level - station_effect) OVER (PARTITION BY pollutant, month_start)
                 AS month_effect
          FROM sweeps WHERE sweep < 20))
SELECT pollutant, month_start, count(*) AS stations, exp(avg(level)) AS plain_level,
       exp(max(month_effect)) AS adjusted_level
FROM sweeps
WHERE sweep = 20
GROUP BY ALL
