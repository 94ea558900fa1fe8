WITH ${stored_mentions}
SELECT keyword,
    row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, repo_name DESC)::INT AS place,
    repo_name, count(*) AS mentions, count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share
FROM mentions
GROUP BY keyword, repo_name
QUALIFY place <= 10
