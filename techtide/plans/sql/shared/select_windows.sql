-- Mentions and their repositories per minute and keyword.
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, keyword AS matched_keyword,
    count(*) AS event_count, string_agg(repo_name, ',' ORDER BY repo_name) AS repos
FROM mentions
GROUP BY window_start, keyword
