WITH ${stored_mentions},
daily AS (
    SELECT event_day, repo_name, count(*) AS mentions,
        row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, repo_name DESC) AS place
    FROM mentions
    GROUP BY event_day, repo_name
)
SELECT today.event_day, today.place::INT AS place, today.repo_name, today.mentions,
    yesterday.place AS previous_place, coalesce(yesterday.mentions, 0) AS previous_mentions
FROM daily AS today LEFT JOIN daily AS yesterday
    ON yesterday.repo_name = today.repo_name AND yesterday.event_day = today.event_day - 1
WHERE today.place <= 10
