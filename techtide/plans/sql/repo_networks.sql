WITH RECURSIVE ${links},
connected AS (
    SELECT repo_name, neighbour AS member FROM neighbours
    UNION
    SELECT connected.repo_name, neighbour
    FROM connected JOIN neighbours ON neighbours.repo_name = member
),
named AS (
    SELECT repo_name, min(member) AS network FROM connected GROUP BY repo_name
),
sizes AS (
    SELECT network, count(DISTINCT repo_name) AS network_repos,
        count(DISTINCT actor_login) AS network_accounts
    FROM named JOIN links USING (repo_name)
    GROUP BY network
)
SELECT * FROM named JOIN sizes USING (network)
