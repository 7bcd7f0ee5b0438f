SELECT * REPLACE (${utc landed_at} AS landed_at) FROM measurements_raw
ORDER BY datetime_utc NULLS LAST
