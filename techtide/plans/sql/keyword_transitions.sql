WITH ${stored_mentions},
spans AS (
    SELECT repo_name, keyword, min(event_time) AS first_time, max(event_time) AS last_time
    FROM mentions GROUP BY ALL
)
SELECT earlier.keyword AS from_keyword, later.keyword AS to_keyword, count(*) AS repos,
    count(*) FILTER (earlier.last_time < later.first_time) AS switched,
    avg((epoch_us(later.first_time) - epoch_us(earlier.first_time)) / 3600e6) AS mean_hours
FROM spans AS earlier JOIN spans AS later USING (repo_name)
WHERE later.first_time > earlier.first_time
GROUP BY ALL
