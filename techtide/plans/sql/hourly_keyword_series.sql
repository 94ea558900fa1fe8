WITH ${stored_mentions},
hours AS (
    SELECT DISTINCT event_day + to_hours(clock_hour) AS hour_start
    FROM mentions, range(24) AS clock(clock_hour)
),
aged AS (
    SELECT keyword, hour_start, date_diff('hour', event_time, hour_start) AS hours_ago
    FROM hours, (vocabulary LEFT JOIN mentions USING (keyword))
)
SELECT keyword, hour_start, count(*) FILTER (hours_ago = 0) AS mentions,
    count(*) FILTER (hours_ago BETWEEN 0 AND 23) / 24 AS moving_average,
    count(*) FILTER (hours_ago >= 0) AS running_total
FROM aged
GROUP BY ALL
