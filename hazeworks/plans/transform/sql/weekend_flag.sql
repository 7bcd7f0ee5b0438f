SELECT sensor_id, datetime_local,
       CASE WHEN isodow(${wall_clock datetime_local}) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM measurements_raw
