-- progress: for each batch, the time of the latest mention in any earlier batch.
${batched_mentions},
progress AS (
    SELECT batch_id, max(max(event_time)) OVER earlier AS latest_before
    FROM batched
    GROUP BY batch_id
    WINDOW earlier AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
