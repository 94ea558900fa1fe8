WITH ${stored_mentions},
tested AS (
    SELECT keyword, contains(search_text, keyword) AS is_mention,
        is_mention AND regexp_matches(
            search_text, '(^|[^a-z0-9])' || regexp_escape(keyword) || '([^a-z0-9]|$)') AS is_whole,
        contains(
            regexp_replace(search_text, '[^a-z0-9]+', ' ', 'g'),
            regexp_replace(keyword, '[^a-z0-9]+', ' ', 'g')) AS is_near
    FROM vocabulary LEFT JOIN usable ON true
)
SELECT keyword, count(*) FILTER (is_mention) AS mentions,
    count(*) FILTER (is_mention AND NOT is_whole) AS inside_word,
    count(*) FILTER (is_near AND NOT is_mention) AS missed
FROM tested
GROUP BY keyword
