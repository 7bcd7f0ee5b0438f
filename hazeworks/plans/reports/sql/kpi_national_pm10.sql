SELECT ${reported avg(value)} AS national_avg_pm10 FROM measurements WHERE pollutant = 'pm10'
