WITH staged AS (SELECT * EXCLUDE (row_id, versions) FROM ${newest_staged_facts})
SELECT *, 'kept' AS action
FROM measurements ANTI JOIN staged USING (location_id, sensor_id, measurement_date, pollutant)
UNION ALL
SELECT id, staged.*, 'updated'
FROM staged JOIN measurements USING (location_id, sensor_id, measurement_date, pollutant)
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM measurements)
       + row_number() OVER (ORDER BY date_trunc('month', measurement_date), pollutant,
                                     measurement_date, location_id, sensor_id),
       *, 'inserted'
FROM staged ANTI JOIN measurements USING (location_id, sensor_id, measurement_date, pollutant)
