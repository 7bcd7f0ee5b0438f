SELECT ${reported avg(value)} AS national_avg_pm25 FROM measurements WHERE pollutant = 'pm25'
