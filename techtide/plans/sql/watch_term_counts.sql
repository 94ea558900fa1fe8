WITH ${stored_mentions},
terms AS (
    SELECT DISTINCT coalesce(list_name, '') AS list_name, trim(${lowercase(term)}, ' ') AS term
    FROM watch_terms
)
SELECT list_name, term, count(row_id) AS events, count(DISTINCT repo_name) AS repos
FROM terms LEFT JOIN usable ON contains(search_text, term)
WHERE term <> ''
GROUP BY ALL
