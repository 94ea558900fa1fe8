WITH ${timeline_objects(timeline_entries)},
named AS (
    SELECT entry_id, snapshot_time::DATE AS snapshot_day, field.key AS keyword,
        CASE WHEN field.type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(field.value AS BIGINT) END
            AS amount
    FROM entries, json_each(entry, '$.top_keywords_in_batch') AS field
    WHERE snapshot_time IS NOT NULL AND json_type(entry, '$.top_keywords_in_batch') = 'OBJECT'
    QUALIFY bool_and(amount IS NOT NULL) OVER (PARTITION BY entry_id)
)
SELECT snapshot_day, keyword, count(*) AS snapshots, sum(amount)::BIGINT AS mentions,
    max(amount) AS peak
FROM named
GROUP BY ALL
