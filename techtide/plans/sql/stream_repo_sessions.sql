WITH ${stored_mentions},
steps AS (
    SELECT repo_name, event_time, keyword,
        event_time > lag(event_time) OVER (PARTITION BY repo_name ORDER BY event_time)
            + INTERVAL 30 MINUTE AS after_pause
    FROM mentions
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY repo_name ORDER BY event_time) AS spell
    FROM steps
)
SELECT repo_name, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS mentions, count(DISTINCT keyword)::INT AS keywords
FROM numbered
GROUP BY repo_name, spell
