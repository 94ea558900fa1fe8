-- batched: the stored mentions with the 30-second batch of their collection.
${stored_mentions},
collected AS (
    SELECT *, floor(epoch_us(${instant(collected_at)}) / 30e6)::BIGINT AS batch_id FROM mentions
),
batched AS (
    SELECT * FROM collected WHERE batch_id IS NOT NULL
)
