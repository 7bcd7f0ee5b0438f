SELECT landing_date,
       CAST(row_number() OVER (PARTITION BY landing_date ORDER BY sensor_rows DESC, sensor_id)
            AS INTEGER) AS place,
       sensor_id, sensor_rows,
       CAST(sum(sensor_rows) OVER (PARTITION BY landing_date) AS BIGINT) AS day_rows
FROM (SELECT CAST(${utc landed_at} AS DATE) AS landing_date, sensor_id, count(*) AS sensor_rows
      FROM measurements_raw GROUP BY ALL)
QUALIFY place <= 5
