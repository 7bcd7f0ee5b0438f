SELECT locality AS city, date_trunc('hour', instant) - to_hours(back) AS window_start,
       count(*) AS readings, avg(value) AS avg_pm25, max(value) AS max_pm25
FROM (SELECT DISTINCT sensor_id, instant, value FROM ${on_time_readings}
      WHERE parameter = 'pm25' AND value >= 0)
JOIN ${links} USING (sensor_id), range(3) AS hours (back)
GROUP BY ALL
