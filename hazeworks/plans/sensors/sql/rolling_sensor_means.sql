SELECT *,
       CASE WHEN count(*) OVER eight >= 6 THEN avg(hourly_mean) OVER eight END AS mean_8h,
       CASE WHEN count(*) OVER whole_day >= 18 THEN avg(hourly_mean) OVER whole_day END AS mean_24h,
       count(*) OVER whole_day AS hours_24h
FROM (SELECT sensor_id, date_trunc('hour', instant) AS hour_start, avg(value) AS hourly_mean
      FROM ${points instant} WHERE value >= 0 GROUP BY ALL)
WINDOW eight AS (PARTITION BY sensor_id ORDER BY hour_start RANGE INTERVAL 7 HOUR PRECEDING),
       whole_day AS (PARTITION BY sensor_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
