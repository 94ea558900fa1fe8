WITH ${stored_mentions},
weeks AS (
    SELECT date_trunc('week', event_day)::DATE AS week_start, count(*) AS events
    FROM usable GROUP BY ALL
),
counts AS (
    SELECT week_start, events, keyword,
        count(*) FILTER (event_day - week_start BETWEEN 0 AND 6) AS mentions,
        count(*) FILTER (event_day - week_start BETWEEN -7 AND -1) AS previous_mentions
    FROM weeks, (vocabulary LEFT JOIN mentions USING (keyword))
    GROUP BY ALL
)
SELECT week_start, keyword, mentions, previous_mentions,
    (mentions - previous_mentions) / nullif(previous_mentions, 0) AS growth,
    mentions / events AS rate,
    row_number() OVER (PARTITION BY week_start ORDER BY mentions DESC, keyword DESC)::INT AS place
FROM counts
