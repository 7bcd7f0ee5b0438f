WITH variety AS (
    SELECT sensor_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM measurements_raw) GROUP BY ALL)
SELECT sensor_id, count(*) AS row_count, count(*) - max(distinct_rows) AS repeats,
       count(*) - count(value) AS bad_values, count(*) FILTER (value < 0) AS negative_values,
       count(*) - count(instant) AS bad_utc_times, count(*) - count(wall_clock) AS bad_local_times,
       count(*) FILTER (landed_at > instant + INTERVAL 48 HOUR) AS late_rows,
       count(*) FILTER (landed_at < instant) AS future_rows
FROM ${parsed_readings} JOIN variety USING (sensor_id)
GROUP BY sensor_id
