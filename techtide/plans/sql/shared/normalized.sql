-- normalized: the admitted feed events, flattened.
normalized AS (
    SELECT receipt_id, id AS event_id, type AS event_type,
        coalesce(repo.name, '') AS repo_name,
        coalesce(actor.login, '') AS actor_login,
        created_at,
        ${utc(polled_at)} AS collected_at,
        coalesce(array_to_string(list_filter(list_concat([repo.name], CASE type
            WHEN 'PushEvent' THEN list_transform(payload.commits, lambda c: c.message)
            WHEN 'CreateEvent' THEN [payload.description]
            WHEN 'PullRequestEvent' THEN [payload.pull_request.title, payload.pull_request.body]
        END), lambda part: part <> ''), ' '), '') AS text_content
    FROM $1
    WHERE ${is_admitted}
)
