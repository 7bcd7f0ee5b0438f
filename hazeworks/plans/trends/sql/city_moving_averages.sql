SELECT *,
       avg(daily_mean) OVER (series RANGE INTERVAL 6 DAY PRECEDING) AS mean_7d,
       avg(daily_mean) OVER (series RANGE INTERVAL 29 DAY PRECEDING) AS mean_30d,
       count(*) OVER (series RANGE INTERVAL 29 DAY PRECEDING) AS days_30d
FROM (SELECT city, state, pollutant, measurement_date, avg(value) AS daily_mean
      FROM ${placed_facts} GROUP BY ALL)
WINDOW series AS (PARTITION BY city, state, pollutant ORDER BY measurement_date)
