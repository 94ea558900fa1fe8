WITH ${published(raw_events)},
${mentions_of(published)}
SELECT event_id, keyword AS matched_keyword, event_day, event_time, repo_name FROM mentions
