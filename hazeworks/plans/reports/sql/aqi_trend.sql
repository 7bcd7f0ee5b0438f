WITH days AS (
    SELECT location_id, measurement_date, max(sub_index) AS aqi FROM ${sub_indexes} GROUP BY ALL)
SELECT grain, period, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi,
       count(DISTINCT location_id) AS stations
FROM (SELECT *, 'day' AS grain, measurement_date AS period FROM days
      UNION ALL SELECT *, 'month', ${month_start} FROM days)
GROUP BY ALL
