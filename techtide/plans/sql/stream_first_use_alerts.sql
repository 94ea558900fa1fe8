WITH ${topic_mentions}
SELECT repo_name, keyword, event_id, actor_login, event_time, appended_at
FROM mentions
QUALIFY 1 = row_number() OVER (
    PARTITION BY repo_name, keyword ORDER BY appended_at, msg_partition, msg_offset)
