WITH ${batch_progress},
judged AS (
    SELECT window_start, keyword,
        window_start + INTERVAL 1 MINUTE <= latest_before - INTERVAL 2 MINUTE AS is_late
    FROM batched JOIN progress USING (batch_id)
)
SELECT window_start, keyword AS matched_keyword,
    count(*) FILTER (is_late IS NOT true) AS accepted, count(*) FILTER (is_late) AS dropped
FROM judged
GROUP BY ALL
