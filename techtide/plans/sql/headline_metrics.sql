WITH ${stored_mentions},
leader AS (
    SELECT keyword FROM mentions GROUP BY keyword ORDER BY count(*) DESC, keyword DESC LIMIT 1
),
current_leader AS (
    SELECT keyword FROM mentions GROUP BY window_start, keyword
    ORDER BY window_start DESC, count(*) DESC, keyword DESC LIMIT 1
)
SELECT count(*) AS total_mentions, count(DISTINCT event_id) AS ai_events,
    count(DISTINCT repo_name) AS ai_repos,
    coalesce((SELECT keyword FROM leader), '-') AS top_technology,
    coalesce((SELECT keyword FROM current_leader), '-') AS current_technology
FROM mentions
