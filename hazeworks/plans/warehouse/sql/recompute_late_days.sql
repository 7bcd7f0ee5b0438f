WITH readings AS (
    SELECT *, CAST(wall_clock AS DATE) AS measurement_date,
           landed_at < TIMESTAMP '2024-12-01' AS early
    FROM ${timed_readings wall_clock}),
standing AS (
    SELECT sensor_id, measurement_date, wall_clock, bool_or(NOT early) AS touched,
           last(value ORDER BY landed_at, value) FILTER (early) AS at_first,
           last(value ORDER BY landed_at, value) AS at_last
    FROM readings GROUP BY ALL)
SELECT sensor_id, measurement_date, count(at_first) AS readings_before,
       avg(at_first) AS value_before, count(*) AS readings_after, avg(at_last) AS value_after
FROM standing
GROUP BY ALL
HAVING bool_or(touched)
