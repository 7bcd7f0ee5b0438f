WITH facts AS (
    SELECT * FROM ${placed_facts} WHERE pollutant = 'pm25' AND value > 0 AND state <> 'Unknown'),
residuals AS (
    SELECT own.location_id, own.sensor_id, measurement_date - DATE '2000-01-01' AS day_number,
           avg(ln(own.value) - ln(other.value)) AS residual
    FROM facts AS own JOIN facts AS other USING (state, measurement_date)
    WHERE other.location_id <> own.location_id
    GROUP BY ALL)
SELECT location_id, sensor_id, count(*) AS days,
       exp(30 * regr_slope(residual, day_number)) AS drift_factor, exp(avg(residual)) AS bias_factor
FROM residuals
GROUP BY ALL
HAVING count(*) >= 14
