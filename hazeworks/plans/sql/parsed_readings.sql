-- All landed rows with their value and times parsed.
SELECT sensor_id, parameter, units, ${numeric value} AS value, ${instant datetime_utc} AS instant,
       ${wall_clock datetime_local} AS wall_clock, ${utc landed_at} AS landed_at
FROM measurements_raw
