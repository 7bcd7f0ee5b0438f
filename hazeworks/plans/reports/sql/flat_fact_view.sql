SELECT id, locations.*, measurements.* EXCLUDE (id, location_id)
FROM locations JOIN measurements USING (location_id)
