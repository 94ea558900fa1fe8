WITH ${stored_mentions},
${scores}
SELECT metric, member_name, stored_scores.score AS old_score, coalesce(scores.score, 0) AS added,
    coalesce(old_score, 0) + added AS score
FROM stored_scores FULL JOIN scores USING (metric, member_name)
WHERE old_score IS NOT NULL OR added > 0
