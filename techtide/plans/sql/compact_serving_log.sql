WITH ${changelog}
SELECT window_start, matched_keyword, arg_max(event_count, batch_id) AS event_count,
    max(batch_id) AS last_batch_id, count(*) AS versions,
    window_start + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM batched) AS is_closed
FROM changelog
GROUP BY window_start, matched_keyword
