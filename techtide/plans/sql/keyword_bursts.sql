WITH ${stored_mentions},
hourly AS (
    SELECT date_trunc('hour', event_time) AS hour_start, keyword, count(*) AS mentions
    FROM mentions GROUP BY ALL
),
compared AS (
    SELECT hourly.*, coalesce(sum(earlier.mentions), 0)::BIGINT AS prior_mentions
    FROM hourly LEFT JOIN hourly AS earlier
        ON earlier.keyword = hourly.keyword
        AND date_diff('hour', earlier.hour_start, hourly.hour_start) BETWEEN 1 AND 24
    GROUP BY ALL
)
SELECT *, 24 * mentions / nullif(prior_mentions, 0) AS ratio
FROM compared
WHERE mentions >= 5 AND 6 * mentions >= prior_mentions
