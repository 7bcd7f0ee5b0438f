SELECT * EXCLUDE (sensor_ids) FROM ${stations}
