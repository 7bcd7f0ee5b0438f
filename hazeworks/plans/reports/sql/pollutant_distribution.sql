SELECT pollutant, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM measurements
GROUP BY pollutant
