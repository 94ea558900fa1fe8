-- earliest: the stored copy of each event id that was collected first.
earliest AS (
    SELECT * FROM event_records
    WHERE event_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY ${instant(collected_at)} NULLS LAST, event_type NULLS LAST, repo_name NULLS LAST,
            actor_login NULLS LAST, created_at NULLS LAST, collected_at NULLS LAST,
            text_content NULLS LAST)
)
