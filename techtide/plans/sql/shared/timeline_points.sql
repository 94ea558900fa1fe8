-- points: the readable ones among the newest 1,000 timeline entries.
newest AS (
    SELECT * FROM timeline_entries ORDER BY entry_id DESC LIMIT 1000
),
${timeline_objects(newest)},
points AS (
    SELECT entry_id, snapshot_time,
        CASE WHEN NOT json_exists(entry, '$.ai_event_count') THEN 0
            WHEN regexp_full_match(entry ->> 'ai_event_count', '-?\d+')
                OR json_type(entry, '$.ai_event_count') = 'DOUBLE'
                AND TRY_CAST(entry ->> 'ai_event_count' AS DOUBLE) % 1 = 0
            THEN TRY_CAST(entry ->> 'ai_event_count' AS BIGINT) END AS ai_event_count,
        CASE WHEN json_type(entry, '$.batch_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> 'batch_id' AS BIGINT) END AS batch_id
    FROM entries
    WHERE snapshot_time IS NOT NULL AND ai_event_count IS NOT NULL
)
