-- published: the first admitted copy of each event id.
${normalized($1)},
published AS (
    SELECT * EXCLUDE (receipt_id) FROM normalized
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY collected_at, receipt_id) = 1
)
