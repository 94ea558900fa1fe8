WITH ${published(raw_events)}
SELECT * FROM published
