WITH landed AS (
    SELECT sensor_id, CAST(wall_clock AS DATE) AS measurement_date, count(*) AS readings,
           avg(value) AS raw_value
    FROM (SELECT DISTINCT sensor_id, wall_clock, value FROM ${timed_readings wall_clock})
    GROUP BY ALL),
facts AS (
    SELECT sensor_id, measurement_date, avg(value) AS fact_value FROM measurements GROUP BY ALL)
SELECT sensor_id, measurement_date, coalesce(readings, 0) AS raw_readings, raw_value, fact_value,
       CASE WHEN fact_value IS NULL THEN 'raw_only' WHEN raw_value IS NULL THEN 'fact_only'
            WHEN round(abs(raw_value - fact_value), 10) > round(abs(fact_value) / 10, 10)
            THEN 'differs' ELSE 'agrees' END AS status
FROM landed FULL JOIN facts USING (sensor_id, measurement_date)
