WITH ${stored_mentions},
words AS (
    SELECT repo_name, unnest(regexp_extract_all(search_text, '[a-z]{4,}')) AS word,
        event_time > (SELECT max(event_time) FROM mentions) - INTERVAL 168 HOUR AS is_recent
    FROM mentions
),
spread AS (
    SELECT word, count(DISTINCT repo_name) FILTER (is_recent) AS recent_repos,
        count(DISTINCT repo_name) FILTER (NOT is_recent) AS earlier_repos,
        (recent_repos + 1) / (earlier_repos + 1) AS growth
    FROM words
    GROUP BY word
)
SELECT row_number() OVER (ORDER BY growth DESC, word DESC)::INT AS place, *
FROM spread
WHERE recent_repos >= 3 AND NOT EXISTS (SELECT 1 FROM vocabulary WHERE contains(word, keyword))
QUALIFY place <= 50
