-- Every point below the clearing level ends a stretch, and a stretch holds at most one alert.
WITH points AS (
    SELECT sensor_id, pollutant, daily_limit, instant, max(value) AS level
    FROM ${on_time_readings} JOIN pollutants ON pollutant = parameter
    WHERE value >= 0 GROUP BY ALL),
stretches AS (
    SELECT *, min(instant) FILTER (level < 0.75 * daily_limit)
              OVER (PARTITION BY sensor_id, pollutant ORDER BY instant DESC) AS cleared_at
    FROM points),
opened AS (
    SELECT *, min(instant) FILTER (level > daily_limit)
              OVER (PARTITION BY sensor_id, pollutant, cleared_at) AS opened_at
    FROM stretches)
SELECT sensor_id, pollutant, opened_at, cleared_at, count(*) AS points, max(level) AS peak_value
FROM opened
WHERE instant >= opened_at AND instant IS DISTINCT FROM cleared_at
GROUP BY ALL
