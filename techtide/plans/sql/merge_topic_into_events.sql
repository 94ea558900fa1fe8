WITH ${earliest_copies},
${topic_events},
merged AS (
    SELECT *, 'stored' AS origin FROM earliest
    UNION ALL
    SELECT event_id, event_type, repo_name, actor_login, created_at, collected_at, text_content,
        'inserted'
    FROM topic_events
    WHERE event_id <> '' AND event_id NOT IN (SELECT event_id FROM earliest)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id ORDER BY appended_at, msg_partition, msg_offset)
)
SELECT *, (SELECT count(*) FROM topic_events WHERE event_id = merged.event_id) AS topic_copies
FROM merged
