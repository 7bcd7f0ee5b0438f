SELECT * FROM ${reading_extract}
