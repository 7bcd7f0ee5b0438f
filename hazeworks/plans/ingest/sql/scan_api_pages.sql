SELECT response_id, position, fetch_id, page, location_id, sensor_id
FROM ${sensor_records good_replies}
