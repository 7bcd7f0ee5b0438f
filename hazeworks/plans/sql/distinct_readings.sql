-- The valued readings without repeats.
SELECT DISTINCT * FROM ${valued_readings}
