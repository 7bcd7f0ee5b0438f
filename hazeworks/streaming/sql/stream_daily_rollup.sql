SELECT sensor_id, CAST(wall_clock AS DATE) AS measurement_date, count(*) AS readings,
       avg(value) AS value, min(value) AS min_value, max(value) AS max_value,
       least(100, 100 * count(*) / 24) AS coverage_percent
FROM ${points wall_clock}
GROUP BY ALL
