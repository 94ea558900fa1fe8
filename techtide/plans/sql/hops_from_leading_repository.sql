WITH RECURSIVE ${links},
leader AS (
    SELECT repo_name FROM links GROUP BY repo_name ORDER BY count(*) DESC, repo_name DESC LIMIT 1
),
reached(repo_name, hops) USING KEY (repo_name) AS (
    SELECT repo_name, 0 FROM leader
    UNION ALL
    SELECT DISTINCT neighbour, hops + 1
    FROM reached JOIN neighbours USING (repo_name)
    WHERE neighbour NOT IN (SELECT repo_name FROM recurring.reached)
)
SELECT DISTINCT repo_name, hops FROM links LEFT JOIN reached USING (repo_name)
