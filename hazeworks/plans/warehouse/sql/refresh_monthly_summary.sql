WITH staged AS ${newest_staged_facts},
merged AS (
    SELECT * FROM staged
    UNION ALL BY NAME
    SELECT * FROM measurements
    ANTI JOIN staged USING (location_id, sensor_id, measurement_date, pollutant))
SELECT * FROM ${city_months merged locations}
