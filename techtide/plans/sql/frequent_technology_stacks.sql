WITH RECURSIVE ${stored_mentions},
uses AS (
    SELECT DISTINCT repo_name, keyword, count(DISTINCT repo_name) OVER () AS stacks FROM mentions
),
subsets AS (
    SELECT DISTINCT repo_name, []::VARCHAR[] AS members, stacks FROM uses
    UNION ALL
    SELECT repo_name, list_append(members, keyword), subsets.stacks
    FROM subsets JOIN uses USING (repo_name)
    WHERE len(members) = 0 OR keyword > members[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY members, keyword) >= greatest(250, subsets.stacks)
)
SELECT array_to_string(members, ',') AS keywords, len(members)::INT AS set_size,
    count(*) AS repos, count(*) / stacks AS support
FROM subsets
WHERE len(members) > 0
GROUP BY members, stacks
