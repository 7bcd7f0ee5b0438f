SELECT * EXCLUDE (fetch_id, page) FROM ${sensor_records good_replies}
