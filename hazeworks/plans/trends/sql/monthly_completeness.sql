WITH facts AS (SELECT *, ${month_start} AS month_start FROM measurements)
SELECT location_id, month_start, count(DISTINCT measurement_date) AS days_reported,
       count(DISTINCT measurement_date) FILTER (coverage_percent >= 75) AS good_days,
       good_days / day(last_day(month_start)) AS completeness
FROM (SELECT location_id, month_start FROM locations, (SELECT DISTINCT month_start FROM facts))
LEFT JOIN facts USING (location_id, month_start)
GROUP BY location_id, month_start
