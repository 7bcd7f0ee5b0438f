SELECT sensor_id, parameter, units, instant AS datetime_utc, value, landed_at
FROM ${timed_readings instant}
WHERE value >= 0 AND instant <= landed_at
QUALIFY row_number() OVER (
    PARTITION BY sensor_id
    ORDER BY instant DESC, landed_at DESC, value DESC, parameter DESC NULLS LAST,
             units DESC NULLS LAST) = 1
