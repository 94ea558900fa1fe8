-- topic_events: every message with the event fields of its value.
topic_texts AS (
    SELECT *, try(decode(msg_value)) AS value_text FROM topic_messages
),
topic_objects AS (
    SELECT *, ${json_object(value_text)} AS event FROM topic_texts
),
topic_events AS (
    SELECT msg_partition, msg_offset, ${utc(appended_at)} AS appended_at,
        event IS NOT NULL AS readable,
        ${event_fields(event)}
    FROM topic_objects
)
