-- A station for each entry of its sensor list.
SELECT * EXCLUDE (sensor_ids), unnest(${sensor_list}) AS sensor_id FROM ${stations}
