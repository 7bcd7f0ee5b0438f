SELECT sensor_id, datetime_utc, datetime_local, ${instant datetime_utc} AS instant,
       ${wall_clock datetime_local} AS wall_clock
FROM measurements_raw
