WITH RECURSIVE hot AS (
    SELECT ${month_start} AS month_start, CAST(floor(2 * latitude) AS INTEGER) AS cell_y,
           CAST(floor(2 * longitude) AS INTEGER) AS cell_x, round(avg(value), 10) AS avg_pm25
    FROM ${placed_facts} AS fact JOIN pollutants USING (pollutant)
    WHERE pollutant = 'pm25' AND ${on_globe fact}
    GROUP BY ALL HAVING avg_pm25 > max(daily_limit)),
reach AS (
    SELECT *, cell_y AS y, cell_x AS x FROM hot
    UNION
    SELECT reach.* REPLACE (hot.cell_y AS y, hot.cell_x AS x)
    FROM reach JOIN hot ON hot.month_start = reach.month_start
    WHERE abs(hot.cell_y - y) <= 1 AND abs(hot.cell_x - x) <= 1)
SELECT month_start, cell_y, cell_x, avg_pm25, min(y) AS region_y,
       first(x ORDER BY y, x) AS region_x, count(*) AS region_cells
FROM reach
GROUP BY ALL
