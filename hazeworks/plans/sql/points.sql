-- The last revision of each sensor and $1.
SELECT * FROM ${timed_readings $1}
QUALIFY row_number() OVER (PARTITION BY sensor_id, $1 ORDER BY landed_at DESC, value DESC) = 1
