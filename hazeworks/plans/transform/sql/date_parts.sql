SELECT sensor_id, datetime_local, CAST(year(clock) AS INTEGER) AS year,
       CAST(month(clock) AS INTEGER) AS month, CAST(day(clock) AS INTEGER) AS day,
       CAST(hour(clock) AS INTEGER) AS hour
FROM (SELECT *, ${wall_clock datetime_local} AS clock FROM measurements_raw)
