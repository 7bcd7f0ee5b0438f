SELECT sensor_id, instant AS datetime_utc, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values,
       first(value ORDER BY landed_at, value) AS original_value,
       last(value ORDER BY landed_at, value) AS final_value,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ${timed_readings instant}
GROUP BY ALL
HAVING distinct_values >= 2
