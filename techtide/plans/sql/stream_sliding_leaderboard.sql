WITH ${stored_mentions},
counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(age) AS window_start, keyword,
        count(*) AS event_count
    FROM mentions, (VALUES (0), (5)) AS ages(age)
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY event_count DESC, keyword DESC)::INT
        AS place,
    keyword AS matched_keyword, event_count
FROM counts
QUALIFY place <= 3
