-- The great-circle distance between the rows $1 and $2.
2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians($2.latitude - $1.latitude) / 2), 2)
    + abs(cos(radians($1.latitude)) * cos(radians($2.latitude)))
      * pow(sin(radians($2.longitude - $1.longitude) / 2), 2))))
