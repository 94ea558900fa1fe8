-- An instant as a UTC time without a zone.
make_timestamp(epoch_us($1))
