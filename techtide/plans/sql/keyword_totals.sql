WITH ${stored_mentions}
SELECT keyword, count(event_id) AS mentions, count(DISTINCT event_id) AS events,
    count(DISTINCT repo_name) AS repos, min(event_time) AS first_time, max(event_time) AS last_time,
    row_number() OVER (ORDER BY count(event_id) DESC, keyword DESC)::INT AS place
FROM vocabulary LEFT JOIN mentions USING (keyword)
GROUP BY keyword
