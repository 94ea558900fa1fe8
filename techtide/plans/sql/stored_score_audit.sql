SELECT metric,
    count(score) AS members,
    coalesce(sum(score), 0)::BIGINT AS score_sum,
    score_sum - (
        SELECT coalesce(sum(score), 0)::BIGINT
        FROM stored_scores
        WHERE metric = 'total_ai_events_detected'
    ) AS surplus
FROM stored_scores
FULL JOIN (VALUES ('top_ai_keywords'), ('top_ai_repos'), ('total_ai_events_detected'))
    AS expected (metric) USING (metric)
GROUP BY metric
