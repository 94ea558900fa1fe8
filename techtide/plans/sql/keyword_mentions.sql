WITH ${stored_mentions}
SELECT event_id, event_type, repo_name, actor_login, event_time, keyword AS matched_keyword,
    true AS is_ai_related, hour(event_time)::INT AS hour_utc
FROM mentions
