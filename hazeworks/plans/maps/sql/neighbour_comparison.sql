WITH months AS ${station_months},
near AS (
    SELECT own.location_id, own.month_start, other.location_id AS neighbour,
           other.avg_pm25 AS level,
           row_number() OVER (PARTITION BY own.location_id, own.month_start
                              ORDER BY round(${distance_km own other}, 6), other.location_id)
           AS place
    FROM months AS own JOIN months AS other ON other.month_start = own.month_start
    WHERE other.location_id <> own.location_id AND ${distance_km own other} <= 50
    QUALIFY place <= 5)
SELECT location_id, month_start, avg_pm25, count(neighbour) AS neighbours,
       arg_min(neighbour, place) AS nearest_location_id, avg(level) AS neighbour_pm25
FROM months LEFT JOIN near USING (location_id, month_start)
GROUP BY ALL
