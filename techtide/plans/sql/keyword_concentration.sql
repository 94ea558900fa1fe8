WITH ${stored_mentions},
repos AS (
    SELECT keyword, count(*) AS own, count(*) FILTER (ends_with(actor_login, '[bot]')) AS by_robots,
        sum(count(*)) OVER (PARTITION BY keyword) AS total,
        sum(count(*)) OVER (PARTITION BY keyword ORDER BY count(*) DESC, repo_name) AS so_far
    FROM mentions
    GROUP BY keyword, repo_name
)
SELECT keyword, sum(own)::BIGINT AS mentions, sum(by_robots)::BIGINT AS bot_mentions,
    max(own / total) AS top_repo_share, sum(pow(own / total, 2)) AS concentration,
    1 + count(*) FILTER (2 * so_far < total) AS repos_for_half
FROM repos
GROUP BY keyword
