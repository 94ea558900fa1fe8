WITH cleaned AS MATERIALIZED (
    SELECT coalesce(source, '') AS source, ${clean_text(text)} AS search_text,
        count(*) OVER (PARTITION BY coalesce(source, '')) AS all_documents
    FROM documents
)
SELECT source, keyword, count(*) AS mentions, count(*) / all_documents AS share
FROM cleaned JOIN vocabulary ON contains(search_text, keyword)
GROUP BY source, keyword, all_documents
