SELECT pollutant, ${month_start} AS month_start, avg(value) AS stored_mean,
       avg(converted) AS converted_mean, count(converted) AS converted_rows,
       count(*) - count(converted) AS unconvertible_rows
FROM (SELECT *, value * CASE units WHEN 'µg/m³' THEN 1 WHEN 'ug/m3' THEN 1 WHEN 'mg/m³' THEN 1000
                                   WHEN 'ppb' THEN ppb_factor WHEN 'ppm' THEN 1000 * ppb_factor
                        END AS converted
      FROM measurements JOIN pollutants USING (pollutant))
GROUP BY ALL
