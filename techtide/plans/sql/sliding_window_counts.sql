WITH ${stored_mentions}
SELECT window_start - to_minutes(age) AS window_start,
    window_start + to_minutes(5 - age) AS window_end,
    keyword AS matched_keyword, count(*) AS event_count, count(DISTINCT repo_name) AS repo_count
FROM mentions, range(5) AS ages(age)
GROUP BY ALL
