SELECT city, state, avg_pm25 FROM ${worst_cities 1}
