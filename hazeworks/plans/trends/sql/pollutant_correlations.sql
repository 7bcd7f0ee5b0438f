WITH levels AS (
    SELECT state, location_id, measurement_date, pollutant, avg(value) AS level
    FROM ${placed_facts} WHERE state <> 'Unknown' GROUP BY ALL)
SELECT a.state, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b, count(*) AS station_days,
       CASE WHEN count(DISTINCT a.level) > 1 AND count(DISTINCT b.level) > 1
            THEN corr(a.level, b.level) END AS correlation
FROM levels AS a JOIN levels AS b USING (location_id, measurement_date)
WHERE a.pollutant < b.pollutant
GROUP BY ALL
HAVING count(*) >= 10
