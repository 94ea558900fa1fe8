WITH ${stored_mentions},
cells AS (
    SELECT strftime(event_day, '%Y-%m-%d') AS on_day, coalesce(event_type, '') AS of_type,
        keyword AS word, event_id, repo_name
    FROM mentions
)
SELECT grouping(on_day, of_type, word)::INT AS rolled_up, coalesce(on_day, '*') AS event_day,
    coalesce(of_type, '*') AS event_type, coalesce(word, '*') AS keyword, count(*) AS mentions,
    count(DISTINCT event_id) AS events, count(DISTINCT repo_name) AS repos
FROM cells
GROUP BY CUBE (on_day, of_type, word)
HAVING count(*) > 0
