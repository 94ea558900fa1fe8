WITH ${topic_mentions},
days AS (
    SELECT appended_at::DATE AS batch_day, count(*) AS latest_count FROM mentions GROUP BY ALL
),
opening AS (
    SELECT coalesce(sum(score) FILTER (metric = 'top_ai_keywords'), 0) AS keyword_sum,
        coalesce(sum(score) FILTER (metric = 'top_ai_repos'), 0) AS repo_sum,
        coalesce(sum(score) FILTER (metric = 'total_ai_events_detected'), 0) AS total,
        (SELECT count(*) FROM timeline_entries) AS entries
    FROM stored_scores
),
ranked AS (
    SELECT member_name, DATE '-infinity' AS since FROM stored_scores WHERE metric = 'top_ai_repos'
    UNION
    SELECT repo_name, appended_at::DATE FROM mentions
)
SELECT batch_day,
    (keyword_sum + sum(latest_count) OVER so_far)::BIGINT AS keyword_sum,
    (repo_sum + sum(latest_count) OVER so_far)::BIGINT AS repo_sum,
    (total + sum(latest_count) OVER so_far)::BIGINT AS total,
    (SELECT count(DISTINCT member_name) FROM ranked WHERE since <= batch_day) AS repos,
    least(1000, entries + count(*) OVER so_far) AS snapshots,
    latest_count
FROM days, opening
WINDOW so_far AS (ORDER BY batch_day)
