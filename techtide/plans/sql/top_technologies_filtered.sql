WITH ${stored_mentions},
top_ten AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, keyword DESC)::INT AS place, keyword,
        count(*) AS mentions
    FROM mentions
    GROUP BY keyword
    QUALIFY place <= 10
)
SELECT 'all' AS selection, * FROM top_ten
UNION ALL
SELECT 'picked', * FROM top_ten WHERE keyword IN ('rag', 'openai', 'ollama', 'rlhf')
