-- ISO-8601 text as a UTC time, or null.
CASE WHEN regexp_full_match(
        $1,
        '[\s\x0b]*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?[\s\x0b]*')
    THEN CASE WHEN regexp_matches($1, ':.*[Z+-]')
        THEN make_timestamp(epoch_us(TRY_CAST($1 AS TIMESTAMPTZ)))
        ELSE TRY_CAST(regexp_replace($1, '[\s\x0b]+$', '') AS TIMESTAMP) END
    END
