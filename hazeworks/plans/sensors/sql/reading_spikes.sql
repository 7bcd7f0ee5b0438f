WITH centred AS (
    SELECT sensor_id, instant AS datetime_utc, value, median(value) OVER daily AS day_median
    FROM ${points instant}
    WINDOW daily AS (PARTITION BY sensor_id, CAST(instant AS DATE))
    QUALIFY count(*) OVER daily >= 12)
SELECT *, median(abs(value - day_median))
          OVER (PARTITION BY sensor_id, CAST(datetime_utc AS DATE)) AS day_mad
FROM centred
QUALIFY day_mad > 0 AND round(abs(value - day_median), 9) > round(8 * day_mad, 9)
