WITH readings AS (
    SELECT DISTINCT location_id, sensor_id, parameter, instant, value
    FROM ${on_time_readings} JOIN ${links} USING (sensor_id) WHERE value > 0)
SELECT location_id, fine.sensor_id AS pm25_sensor_id, fine.instant AS pm25_at, fine.value AS pm25,
       coarse.sensor_id AS pm10_sensor_id, coarse.instant AS pm10_at, coarse.value AS pm10,
       fine.value / coarse.value AS pm_ratio
FROM readings AS fine JOIN readings AS coarse USING (location_id)
WHERE fine.parameter = 'pm25' AND coarse.parameter = 'pm10'
  AND coarse.instant BETWEEN fine.instant - INTERVAL 10 MINUTE AND fine.instant + INTERVAL 10 MINUTE
