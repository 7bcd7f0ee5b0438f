WITH points AS (
    SELECT * FROM ${timed_readings instant}
    WHERE parameter IN ('pm25', 'pm10') AND value >= 0
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, parameter, instant ORDER BY landed_at DESC, value DESC) = 1),
placed AS (SELECT * FROM points JOIN ${links} USING (sensor_id)),
coarse AS (
    SELECT location_id, instant, max(value) AS value
    FROM placed WHERE parameter = 'pm10' GROUP BY ALL),
compared AS (
    SELECT fine.location_id, fine.value,
           CASE WHEN fine.instant <= coarse.instant + INTERVAL 60 MINUTE
                THEN coarse.value END AS pm10
    FROM (SELECT * FROM placed WHERE parameter = 'pm25') AS fine
    ASOF LEFT JOIN coarse
      ON coarse.location_id = fine.location_id AND coarse.instant <= fine.instant)
SELECT location_id, count(*) AS pm25_points, count(pm10) AS matched,
       count(*) FILTER (value > pm10) AS violations
FROM compared
GROUP BY ALL
