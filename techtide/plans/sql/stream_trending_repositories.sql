WITH ${stored_mentions},
aged AS (
    SELECT *, (epoch_us(max(event_time) OVER ()) - epoch_us(event_time)) / 86400e6 AS days_old
    FROM mentions
)
SELECT repo_name, sum(pow(0.5, days_old)) AS score, count(*) AS mentions,
    max(event_time) AS last_time
FROM aged
GROUP BY repo_name
