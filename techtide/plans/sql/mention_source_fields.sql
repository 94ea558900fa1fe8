WITH firsts AS (
    SELECT * FROM raw_events
    WHERE ${is_admitted}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, receipt_id) = 1
),
parts AS (
    SELECT id, 'repo_name' AS source_field, repo.name AS part FROM firsts
    UNION ALL
    SELECT id, 'commit', unnest(payload.commits).message FROM firsts WHERE type = 'PushEvent'
    UNION ALL
    SELECT id, 'description', payload.description FROM firsts WHERE type = 'CreateEvent'
    UNION ALL
    SELECT id, 'title', payload.pull_request.title FROM firsts WHERE type = 'PullRequestEvent'
    UNION ALL
    SELECT id, 'body', payload.pull_request.body FROM firsts WHERE type = 'PullRequestEvent'
)
SELECT keyword, source_field, count(*) AS texts, count(DISTINCT id) AS events
FROM parts JOIN vocabulary ON contains(${clean_text(part)}, keyword)
GROUP BY ALL
