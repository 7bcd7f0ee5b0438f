SELECT * REPLACE (
    CASE WHEN isfinite(value) THEN value END AS value,
    CASE WHEN isfinite(min_value) THEN min_value END AS min_value,
    CASE WHEN isfinite(max_value) THEN max_value END AS max_value,
    CASE WHEN isfinite(coverage_percent) THEN coverage_percent END AS coverage_percent)
FROM measurement_batches
