WITH expected AS (
    SELECT sensor_id, location_id, CAST(midnight AS DATE) AS measurement_date
    FROM (SELECT sensor_id, location_id, CAST(${instant datetime_first} AS DATE) AS since,
                 CAST(${instant datetime_last} AS DATE) AS through
          FROM ${sensor_catalogue} WHERE sensor_id IS NOT NULL),
         generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days(midnight)
    WHERE midnight BETWEEN coalesce(since, midnight) AND coalesce(through, midnight)),
lacking AS (
    SELECT *, measurement_date - CAST(row_number() OVER (
                  PARTITION BY sensor_id ORDER BY measurement_date) AS INTEGER) AS run
    FROM expected ANTI JOIN measurements USING (sensor_id, measurement_date))
SELECT sensor_id, location_id, min(measurement_date) AS date_from,
       max(measurement_date) AS date_to, count(*) AS days
FROM lacking GROUP BY sensor_id, location_id, run
