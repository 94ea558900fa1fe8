WITH ${timeline_objects(timeline_entries)},
numbered AS (
    SELECT entry_id, snapshot_time, TRY_CAST(entry ->> 'batch_id' AS BIGINT) AS batch_id
    FROM entries
    WHERE snapshot_time IS NOT NULL AND json_type(entry, '$.batch_id') IN ('BIGINT', 'UBIGINT')
),
steps AS (
    SELECT *,
        lag(batch_id) OVER written AS previous_batch_id,
        (epoch_us(snapshot_time) - lag(epoch_us(snapshot_time)) OVER written) / 1e6 AS pause
    FROM numbered
    WHERE batch_id IS NOT NULL
    WINDOW written AS (ORDER BY entry_id)
)
SELECT snapshot_time::DATE AS snapshot_day,
    count(*) AS snapshots,
    count(*) FILTER (batch_id < previous_batch_id) AS restarts,
    count(*) FILTER (batch_id = previous_batch_id) AS replayed_batches,
    count(*) FILTER (pause < 0) AS clock_steps_back,
    max(pause) AS longest_pause_seconds
FROM steps
GROUP BY snapshot_day
