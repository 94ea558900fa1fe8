WITH ${topic_mentions}
SELECT window_start, keyword AS matched_keyword, count(*) AS event_count,
    1 = row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword DESC)
        AS is_leader
FROM mentions
WHERE window_start + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM mentions)
GROUP BY window_start, keyword
