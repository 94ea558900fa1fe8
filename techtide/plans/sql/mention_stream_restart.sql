WITH ${topic_mentions}
SELECT window_start, keyword AS matched_keyword, repo_name, count(*) AS event_count
FROM mentions
GROUP BY ALL
