WITH ${changelog},
emitted AS (
    SELECT keyword, repo_name
    FROM changelog JOIN batched USING (window_start)
    WHERE keyword = matched_keyword AND batched.batch_id <= changelog.batch_id
)
SELECT 'top_ai_keywords' AS metric, keyword AS member_name, count(*) AS score
FROM emitted GROUP BY keyword
UNION ALL
SELECT 'top_ai_repos', repo_name, count(*) FROM emitted GROUP BY repo_name
UNION ALL
SELECT 'total_ai_events_detected', '', count(*) FROM emitted HAVING count(*) > 0
