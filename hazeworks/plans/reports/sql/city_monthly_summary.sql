SELECT * FROM ${city_months measurements locations}
