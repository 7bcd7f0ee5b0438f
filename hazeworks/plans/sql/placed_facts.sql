-- Every fact with its station.
SELECT * FROM measurements JOIN locations USING (location_id)
