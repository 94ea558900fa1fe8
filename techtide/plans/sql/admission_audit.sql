WITH judged AS (
    SELECT ${utc(polled_at)}::DATE AS poll_day, coalesce(type, '') AS event_type,
        CASE WHEN coalesce(id, '') = '' THEN 'no_id'
            WHEN NOT ${is_admitted} THEN 'other_type'
            WHEN row_number() OVER copies > 1 THEN 'repeat'
            ELSE 'published' END AS outcome
    FROM raw_events
    WINDOW copies AS (PARTITION BY id, ${is_admitted} ORDER BY polled_at, receipt_id)
)
SELECT *, count(*) AS sightings FROM judged GROUP BY ALL
