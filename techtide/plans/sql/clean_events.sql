SELECT event_id, ${instant(created_at)} AS event_time,
    ${clean_text(text_content)} AS text_clean,
    ${clean_name(repo_name)} AS repo_clean,
    text_clean || ' ' || repo_clean AS combined_text
FROM event_records
WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND event_time IS NOT NULL
