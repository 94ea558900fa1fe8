WITH ${changelog}
SELECT matched_keyword AS keyword, sum(added)::BIGINT AS exact_total,
    sum(event_count)::BIGINT AS additive_total, additive_total / exact_total AS inflation
FROM changelog
GROUP BY matched_keyword
