WITH means AS (
    SELECT state, pollutant_display, round(avg(value), 10) AS level
    FROM ${placed_facts} WHERE state <> 'Unknown' GROUP BY ALL)
SELECT state, pollutant_display, ${reported level} AS avg_value,
       (SELECT CAST(1 + count(*) AS INTEGER) FROM means AS worse
        WHERE worse.pollutant_display IS NOT DISTINCT FROM means.pollutant_display
          AND worse.level > means.level) AS pollution_rank
FROM means
