SELECT *, date_diff('second', last_seen, back_at) AS gap_seconds
FROM (SELECT sensor_id, lag(instant) OVER (PARTITION BY sensor_id ORDER BY instant) AS last_seen,
             instant AS back_at
      FROM ${timed_readings instant})
WHERE gap_seconds > 3 * 3600
