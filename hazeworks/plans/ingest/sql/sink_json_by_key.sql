SELECT * EXCLUDE (response_id, position, fetch_id, page) FROM ${sensor_records kept_pages}
