-- The sensors on any line of the extract.
SELECT DISTINCT unnest(${sensor_list}) AS sensor_id FROM locations_raw
