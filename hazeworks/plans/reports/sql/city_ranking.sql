SELECT pollutant, city, state, ${reported level} AS avg_value,
       CAST(rank() OVER (PARTITION BY pollutant ORDER BY level DESC) AS INTEGER) AS pollution_rank
FROM (SELECT pollutant, city, state, round(avg(value), 10) AS level
      FROM ${placed_facts} WHERE city <> 'Unknown' AND state <> 'Unknown' GROUP BY ALL)
