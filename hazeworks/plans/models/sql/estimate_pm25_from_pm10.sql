WITH days AS (
    SELECT location_id, measurement_date, state, avg(value) FILTER (pollutant = 'pm10') AS pm10,
           avg(value) FILTER (pollutant = 'pm25') AS pm25
    FROM ${placed_facts} WHERE value > 0 GROUP BY ALL),
lines AS (
    SELECT state, count(*) AS training_days, count(DISTINCT pm10) AS distinct_levels,
           regr_intercept(ln(pm25), ln(pm10)) AS intercept, regr_slope(ln(pm25), ln(pm10)) AS slope
    FROM days WHERE pm10 IS NOT NULL AND pm25 IS NOT NULL GROUP BY ALL)
SELECT location_id, measurement_date, days.state, pm10, coalesce(training_days, 0) AS training_days,
       CASE WHEN training_days >= 30 AND distinct_levels > 1
            THEN exp(intercept + slope * ln(pm10)) END AS estimated_pm25
FROM days LEFT JOIN lines ON lines.state IS NOT DISTINCT FROM days.state
WHERE pm10 IS NOT NULL AND pm25 IS NULL
