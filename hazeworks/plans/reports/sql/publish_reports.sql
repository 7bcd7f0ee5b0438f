WITH facts AS ${placed_facts},
known AS (SELECT * FROM facts WHERE state <> 'Unknown'),
months AS (SELECT DISTINCT pollutant_display, year, month, month_name FROM measurements)
SELECT 'top_polluted_cities' AS report, count(*) AS row_count FROM ${worst_cities 20}
UNION ALL SELECT 'pm25_by_state', count(DISTINCT state) FROM known WHERE pollutant = 'pm25'
UNION ALL SELECT 'pollutant_monthly_trend', count(*) FROM months
UNION ALL SELECT 'monthly_averages', count(*) FROM months
UNION ALL SELECT 'daily_averages', count(*)
          FROM (SELECT DISTINCT measurement_date, pollutant_display FROM measurements)
UNION ALL SELECT 'top_polluted_stations', least(count(*), 25)
          FROM (SELECT 1 FROM facts GROUP BY location_name, city, state, pollutant_display
                HAVING count(*) >= 5)
UNION ALL SELECT 'kpi_cards', 1
UNION ALL SELECT 'flat_fact_view', count(*) FROM facts
UNION ALL SELECT 'city_monthly_summary', count(*) FROM ${city_months measurements locations}
UNION ALL SELECT 'state_ranking', count(*)
          FROM (SELECT DISTINCT state, pollutant_display FROM known)
