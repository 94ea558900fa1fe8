-- changelog: the running count of every window and keyword that a batch changes.
${batched_mentions},
changelog AS (
    SELECT batch_id, window_start, keyword AS matched_keyword, count(*) AS added,
        sum(count(*)) OVER (PARTITION BY window_start, keyword ORDER BY batch_id)::BIGINT
            AS event_count
    FROM batched
    GROUP BY batch_id, window_start, keyword
)
