SELECT sensor_id, datetime_local, monthname(clock) AS month_name, dayname(clock) AS day_name
FROM (SELECT *, ${wall_clock datetime_local} AS clock FROM measurements_raw)
