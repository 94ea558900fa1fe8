WITH ${stored_mentions},
listed AS (
    SELECT keyword, true AS is_old FROM vocabulary
    UNION ALL
    SELECT trim(${lowercase(term)}, ' '), false FROM watch_terms WHERE trim(term, ' ') <> ''
),
keywords AS (
    SELECT keyword, bool_or(is_old) AS is_old, keyword NOT IN ('rag', 'chroma') AS is_new
    FROM listed GROUP BY keyword
),
found AS (
    SELECT repo_name, keywords.* FROM usable JOIN keywords ON contains(search_text, keyword)
    WHERE is_old OR is_new
),
members AS (
    SELECT 'top_ai_keywords' AS metric, keyword AS member_name, is_old, is_new FROM found
    UNION ALL SELECT 'top_ai_repos', repo_name, is_old, is_new FROM found
    UNION ALL SELECT 'total_ai_events_detected', '', is_old, is_new FROM found
    UNION ALL SELECT 'total_ai_events_detected', '', false, false
)
SELECT metric, member_name,
    count(*) FILTER (is_old) AS old_score,
    count(*) FILTER (is_old AND NOT is_new) AS removed,
    count(*) FILTER (is_new AND NOT is_old) AS added,
    count(*) FILTER (is_new) AS score
FROM members
GROUP BY ALL
