WITH ${page_events},
${published(page_events)},
${mentions_of(published)},
panels AS (
    SELECT 'keywords' AS panel, keyword AS label, count(*) AS mentions FROM mentions GROUP BY ALL
    UNION ALL
    SELECT 'repositories', repo_name, count(*) FROM mentions GROUP BY ALL
    UNION ALL
    SELECT 'total', '', count(*) FROM mentions
)
SELECT panel,
    row_number() OVER (PARTITION BY panel ORDER BY mentions DESC, label DESC)::INT AS place,
    label, mentions
FROM panels
QUALIFY place <= 10
