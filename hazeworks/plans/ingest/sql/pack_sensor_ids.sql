SELECT response_id, position, location_id, sensor_ids FROM ${station_records good_replies}
