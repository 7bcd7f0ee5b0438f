SELECT * EXCLUDE (fetch_id, page, fetched_at) FROM ${station_records good_replies}
WHERE country_code = 'IN'
