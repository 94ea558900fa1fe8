"""Explicit schemas, which avoid the extra pass over the data that schema inference needs."""

# A raw feed event, pruned to the fields that are used.
FEED_EVENT = """
    id STRING,
    type STRING,
    actor STRUCT<login STRING>,
    repo STRUCT<name STRING>,
    created_at STRING,
    payload STRUCT<
        commits ARRAY<STRUCT<message STRING>>,
        description STRING,
        pull_request STRUCT<title STRING, body STRING>
    >
"""

# The flattened event published to the topic. All fields are strings, including timestamps.
EVENT_FIELDS = (
    "event_id",
    "event_type",
    "repo_name",
    "actor_login",
    "created_at",
    "collected_at",
    "text_content",
)
EVENT = ", ".join(f"{field} STRING" for field in EVENT_FIELDS)

# The same event inside the collector, where collected_at is still a TIMESTAMP.
COLLECTED_EVENT = EVENT.replace("collected_at STRING", "collected_at TIMESTAMP")

POLLED_EVENT = f"receipt_id BIGINT, polled_at TIMESTAMP, {FEED_EVENT}"
FEED_PAGE = "page_id BIGINT, fetched_at TIMESTAMP, http_status INT, rate_remaining INT, body STRING"

MESSAGE = "msg_key BINARY, msg_value BINARY"
DELIVERED_MESSAGE = (
    f"msg_offset BIGINT, msg_partition BIGINT, appended_at TIMESTAMP, {MESSAGE}"
)

SCORE = "metric STRING, member_name STRING, score BIGINT"
TIMELINE_ENTRY = "entry_id BIGINT, entry_json STRING"
VOCABULARY = "keyword STRING, list_position INT"

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    "feed_pages": FEED_PAGE,
    "raw_events": POLLED_EVENT,
    "topic_messages": DELIVERED_MESSAGE,
    "event_records": EVENT,
    "replay_files": "file_id BIGINT, file_name STRING, content STRING",
    "stored_scores": SCORE,
    "timeline_entries": TIMELINE_ENTRY,
    "reviewed_events": (
        "review_id BIGINT, reviewed_at TIMESTAMP, event_type STRING, repo_name STRING, "
        "text_content STRING, is_ai BOOLEAN"
    ),
    "vocabulary": VOCABULARY,
    "watch_terms": "term_id BIGINT, list_name STRING, term STRING",
    "documents": "doc_id BIGINT, text STRING, source STRING",
}
