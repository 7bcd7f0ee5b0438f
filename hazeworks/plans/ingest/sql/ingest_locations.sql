SELECT * EXCLUDE (response_id, position, fetch_id, page, fetched_at)
FROM ${station_records kept_pages}
WHERE country_code = 'IN'
