WITH ${batched_mentions},
counts AS (
    SELECT batch_id, keyword, count(*) AS mentions FROM batched GROUP BY ALL
)
SELECT batch_id, make_timestamp((batch_id + 1) * 30000000) AS snapshot_time,
    sum(mentions)::BIGINT AS ai_event_count,
    string_agg(keyword || '=' || mentions, ',' ORDER BY keyword) AS top_keywords_in_batch
FROM counts
GROUP BY batch_id
ORDER BY batch_id DESC
LIMIT 1000
