SELECT parameter, is_weekend, count(*) AS row_count FROM ${flat_table} GROUP BY ALL
