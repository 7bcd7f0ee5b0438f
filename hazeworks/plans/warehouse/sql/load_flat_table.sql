SELECT * FROM ${flat_table}
