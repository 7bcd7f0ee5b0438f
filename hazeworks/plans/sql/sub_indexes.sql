-- Each non-negative fact's place on its pollutant's index scale.
SELECT location_id, measurement_date, pollutant,
       coalesce(
           [band.index_lo
            + (value - band.lo) * (band.index_hi - band.index_lo) / (band.hi - band.lo)
            FOR band IN bands IF band.lo <= value AND value < band.hi][1],
           bands[-1].index_hi) AS sub_index
FROM measurements JOIN pollutants USING (pollutant)
WHERE value >= 0
