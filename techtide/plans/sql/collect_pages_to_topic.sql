WITH ${page_events},
${published(page_events)}
SELECT nullif(repo_name, '') AS msg_key, * FROM published
