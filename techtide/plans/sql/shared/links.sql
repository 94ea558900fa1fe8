-- links: accounts and their repositories. neighbours: repositories that share accounts.
${stored_mentions},
links AS (
    SELECT DISTINCT actor_login, repo_name FROM mentions
    WHERE actor_login <> '' AND repo_name <> '' AND NOT ends_with(actor_login, '[bot]')
),
neighbours AS (
    SELECT one.repo_name, other.repo_name AS neighbour, count(*) AS shared_accounts
    FROM links AS one JOIN links AS other USING (actor_login)
    GROUP BY ALL
)
