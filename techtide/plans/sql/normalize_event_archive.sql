WITH ${normalized(raw_events)}
SELECT * FROM normalized
