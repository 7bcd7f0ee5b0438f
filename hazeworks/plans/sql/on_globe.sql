-- Whether the row $1 has a usable position.
abs($1.latitude) <= 90 AND abs($1.longitude) <= 180
