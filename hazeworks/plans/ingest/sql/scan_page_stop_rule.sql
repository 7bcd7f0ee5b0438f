SELECT fetch_id, page, response_id, CAST(record_count AS INTEGER) AS record_count
FROM ${kept_pages measurement_pages}
