SELECT row_number() OVER (ORDER BY date_trunc('month', measurement_date), pollutant,
                                   measurement_date, location_id, sensor_id) AS id, *
FROM ${daily_facts}
