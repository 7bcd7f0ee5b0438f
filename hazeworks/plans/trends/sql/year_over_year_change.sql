WITH months AS (
    SELECT location_id, state, pollutant, ${month_start} AS month_start, avg(value) AS level
    FROM ${placed_facts} GROUP BY ALL)
SELECT *, CASE WHEN round(previous_value, 10) <> 0 THEN avg_value / previous_value END AS ratio
FROM (SELECT later.state, later.pollutant, later.month_start, count(*) AS stations,
             avg(later.level) AS avg_value, avg(earlier.level) AS previous_value
      FROM months AS later JOIN months AS earlier USING (location_id, pollutant)
      WHERE earlier.month_start + INTERVAL 1 YEAR = later.month_start
      GROUP BY ALL)
