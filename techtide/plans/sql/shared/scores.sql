-- scores: the mentions per keyword, per repository and in total.
scores AS (
    SELECT 'top_ai_keywords' AS metric, keyword AS member_name, count(*) AS score
    FROM mentions GROUP BY keyword
    UNION ALL
    SELECT 'top_ai_repos', repo_name, count(*) FROM mentions GROUP BY repo_name
    UNION ALL
    SELECT 'total_ai_events_detected', '', count(*) FROM mentions
)
