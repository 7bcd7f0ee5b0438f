SELECT count(*) AS total_stations FROM locations
