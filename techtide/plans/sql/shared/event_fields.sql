-- The seven event fields of a JSON object.
$1 ->> 'event_id' AS event_id,
        $1 ->> 'event_type' AS event_type,
        $1 ->> 'repo_name' AS repo_name,
        $1 ->> 'actor_login' AS actor_login,
        $1 ->> 'created_at' AS created_at,
        $1 ->> 'collected_at' AS collected_at,
        $1 ->> 'text_content' AS text_content
