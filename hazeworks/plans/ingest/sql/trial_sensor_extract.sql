WITH chosen AS (
    SELECT sensor_id, CAST(row_number() OVER (ORDER BY sensor_id) AS INTEGER) AS position
    FROM ${listed_sensors} QUALIFY position <= 100)
SELECT chosen.sensor_id, position, count(page) AS pages_kept,
       CAST(coalesce(sum(record_count), 0) AS BIGINT) AS records_kept,
       count(*) FILTER (page = 10 AND record_count >= page_limit) > 0 AS capped
FROM chosen LEFT JOIN ${kept_pages measurement_pages} AS kept
  ON kept.sensor_id = chosen.sensor_id AND page <= 10
GROUP BY chosen.sensor_id, position
