SELECT * FROM ${valued_readings}
