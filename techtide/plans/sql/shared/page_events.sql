-- page_events: the events on the sound feed pages, shaped like polled events.
pages_read AS (
    SELECT *, CASE WHEN http_status < 400 THEN ${json_array(body)} END AS listed FROM feed_pages
),
page_elements AS (
    SELECT page_id, fetched_at, unnest(listed) AS event, generate_subscripts(listed, 1) AS position
    FROM pages_read
),
page_events AS (
    SELECT page_id, [page_id, position] AS receipt_id, fetched_at AS polled_at,
        unnest(json_transform(event, '{
            "id": "VARCHAR", "type": "VARCHAR", "created_at": "VARCHAR",
            "actor": {"login": "VARCHAR"}, "repo": {"name": "VARCHAR"},
            "payload": {"commits": [{"message": "VARCHAR"}], "description": "VARCHAR",
                        "pull_request": {"title": "VARCHAR", "body": "VARCHAR"}}}'))
    FROM page_elements
)
