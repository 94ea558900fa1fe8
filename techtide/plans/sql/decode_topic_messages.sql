WITH ${topic_events}
SELECT msg_partition, msg_offset,
    CASE WHEN NOT readable THEN 'unreadable' WHEN event_id IS NULL THEN 'no_id'
        WHEN repo_name IS NULL THEN 'no_repo' WHEN ${instant(created_at)} IS NULL THEN 'bad_time'
        ELSE 'ok' END AS status,
    event_id, event_type, repo_name, actor_login, created_at, collected_at, text_content
FROM topic_events
