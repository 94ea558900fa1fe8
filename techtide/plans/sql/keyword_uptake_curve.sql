WITH ${stored_mentions},
firsts AS (
    SELECT keyword, repo_name, min(event_day) AS first_day FROM mentions GROUP BY ALL
),
active AS (
    SELECT keyword, event_day, count(DISTINCT repo_name) AS active_repos FROM mentions GROUP BY ALL
)
SELECT active.*, count(*) FILTER (first_day = event_day) AS new_repos,
    count(*) FILTER (first_day <= event_day) AS total_repos
FROM active JOIN firsts USING (keyword)
GROUP BY ALL
