-- The first day of a fact's month.
CAST(date_trunc('month', measurement_date) AS DATE)
