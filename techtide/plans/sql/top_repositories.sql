WITH ${stored_mentions}
SELECT row_number() OVER (ORDER BY count(*) DESC, repo_name DESC)::INT AS place,
    repo_name AS repository, count(*) AS mentions, 'https://github.com/' || repo_name AS url
FROM mentions
GROUP BY repo_name
QUALIFY place <= 10
