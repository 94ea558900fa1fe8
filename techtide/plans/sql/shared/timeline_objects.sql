-- entries: timeline entries with their JSON object and its time.
entry_objects AS (
    SELECT entry_id, ${json_object(entry_json)} AS entry, entry ->> 'timestamp' AS time_text
    FROM $1
),
entries AS (
    SELECT *, ${instant(time_text)} AS snapshot_time FROM entry_objects
)
