WITH ${batched_mentions}
SELECT batch_id, 'keyword' AS kind, keyword AS member_name, count(*) AS mentions
FROM batched GROUP BY ALL
UNION ALL
SELECT batch_id, 'repository', repo_name, count(*) FROM batched GROUP BY ALL
UNION ALL
SELECT batch_id, 'total', '', count(*) FROM batched GROUP BY ALL
