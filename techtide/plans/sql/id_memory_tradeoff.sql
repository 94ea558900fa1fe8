WITH repeated AS (
    SELECT (epoch_us(polled_at) - min(epoch_us(polled_at)) OVER (PARTITION BY id)) / 1e6 AS delay
    FROM raw_events
    WHERE ${is_admitted}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, receipt_id) > 1
)
SELECT memory_seconds, count(delay) AS repeats,
    count(*) FILTER (delay >= memory_seconds) AS at_risk
FROM (VALUES (60), (600), (3600), (21600), (86400)) AS memories(memory_seconds)
    LEFT JOIN repeated ON true
GROUP BY memory_seconds
