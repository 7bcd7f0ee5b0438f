-- The timestamp $1 in UTC, without a zone.
make_timestamp(epoch_us($1))
