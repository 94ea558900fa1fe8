WITH ${timeline_points}
SELECT entry_id, row_number() OVER (ORDER BY snapshot_time, entry_id)::INT AS place,
    snapshot_time, ai_event_count, batch_id
FROM points
