WITH ${batch_progress}
SELECT limit_seconds, count(keyword) AS mentions,
    count(*) FILTER (window_start + INTERVAL 1 MINUTE <= latest_before - to_seconds(limit_seconds))
        AS dropped,
    dropped / nullif(count(keyword), 0) AS dropped_share
FROM (VALUES (30), (120), (600), (3600), (86400)) AS limits(limit_seconds)
    LEFT JOIN (batched JOIN progress USING (batch_id)) ON true
GROUP BY limit_seconds
