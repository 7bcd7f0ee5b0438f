WITH days AS (
    SELECT location_id, pollutant, CAST(year(measurement_date) AS INTEGER) AS year,
           measurement_date, daily_limit, max(value) AS level
    FROM measurements JOIN pollutants USING (pollutant) GROUP BY ALL),
placed AS (
    SELECT *, 100 * count(*) OVER (yearly ORDER BY level) >= 98 * count(*) OVER yearly AS covers
    FROM days WINDOW yearly AS (PARTITION BY location_id, pollutant, year))
SELECT location_id, pollutant, year, count(*) AS days_reported,
       count(*) FILTER (level > daily_limit) AS days_over, avg(level) AS annual_mean,
       min(level) FILTER (covers) AS p98,
       first(measurement_date ORDER BY level DESC, measurement_date) AS worst_date
FROM placed
GROUP BY ALL
