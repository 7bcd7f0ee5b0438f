WITH grid AS (
    SELECT north / 2 AS latitude, east / 2 AS longitude
    FROM generate_series(12, 76) AS y (north), generate_series(132, 196) AS x (east)),
near AS (
    SELECT month_start, grid.*, avg_pm25,
           1 / pow(greatest(${distance_km grid station}, 1), 2) AS weight
    FROM grid, ${station_months} AS station
    WHERE ${distance_km grid station} <= 100)
SELECT month_start, latitude, longitude, count(*) AS stations,
       sum(weight * avg_pm25) / sum(weight) AS pm25
FROM near
GROUP BY ALL
