WITH ${stored_mentions}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, keyword AS matched_keyword,
    repo_name, count(*) AS event_count
FROM mentions
GROUP BY window_start, keyword, repo_name
