SELECT min(measurement_date) AS earliest_date, max(measurement_date) AS latest_date
FROM measurements
