SELECT response_id, position, location_id, parameters FROM ${station_records good_replies}
