SELECT * FROM ${worst_cities 20}
