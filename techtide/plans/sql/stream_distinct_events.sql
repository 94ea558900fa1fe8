WITH ${topic_mentions}
SELECT window_start, count(DISTINCT event_id) AS ai_events,
    count(DISTINCT (event_id, keyword)) AS distinct_mentions
FROM mentions
GROUP BY window_start
