WITH ${links},
sizes AS (
    SELECT repo_name, count(*) AS accounts FROM links GROUP BY repo_name
),
scored AS (
    SELECT neighbours.*,
        shared_accounts / (own.accounts + other.accounts - shared_accounts) AS similarity
    FROM neighbours
        JOIN sizes AS own ON own.repo_name = neighbours.repo_name
        JOIN sizes AS other ON other.repo_name = neighbour
    WHERE neighbours.repo_name <> neighbour
)
SELECT repo_name,
    row_number() OVER (PARTITION BY repo_name ORDER BY similarity DESC, neighbour DESC)::INT
        AS place,
    neighbour AS related_repo, shared_accounts, similarity
FROM scored
QUALIFY place <= 5
