"""Tests for filtering, flattening, publishing and upserting events."""

import json
from collections import Counter
from unittest.mock import patch

import pytest

from techtide.jobs.collect import collect_events, validate_and_route_messages
from techtide.jobs.event_table import EventTable
from techtide.operators.duplicates import deduplicate
from techtide.operators.ingest import filter_accepted_events, normalize
from techtide.operators.messages import decode
from techtide.plans.collection import encode_topic_messages
from techtide.schemas import DELIVERED_MESSAGE, EVENT_FIELDS, POLLED_EVENT
from techtide.sources.json_files import read_feed_archive
from techtide.sources.tables import read_table
from techtide.sources.topics import FolderTopic
from tests.builders import (
    make_arrow_table,
    event,
    feed_event,
    make_dataframe,
    make_message,
    polled,
)
from tests.comparison import rows


def test_normalize_extracts_text_by_event_type(spark):
    commits = [{"message": "x"}, {"message": ""}, {}, None, {"message": " y"}]
    payload = {
        "commits": commits,
        "description": "d",
        "pull_request": {"title": "t", "body": "b"},
    }
    cases = [
        ({"type": "PushEvent", "payload": payload}, "a/b x  y"),
        ({"type": "CreateEvent", "payload": payload}, "a/b d"),
        ({"type": "PullRequestEvent", "payload": payload}, "a/b t b"),
        ({"type": "WatchEvent", "payload": payload}, "a/b"),
        ({"type": "PushEvent", "payload": None}, "a/b"),
        ({"type": "CreateEvent", "payload": payload, "repo": None}, "d"),
        ({"type": "WatchEvent", "repo": {"name": None}}, ""),
    ]
    polled_events = [
        polled(receipt_id, **fields) for receipt_id, (fields, _) in enumerate(cases)
    ]
    texts = normalize(make_dataframe(spark, polled_events, POLLED_EVENT)).select(
        "receipt_id", "text_content"
    )
    assert [text for _, text in rows(texts)] == [text for _, text in cases]


def test_event_filter_requires_id_and_exact_type_match(spark):
    polled_events = [
        polled(0),
        polled(1, None),
        polled(2, ""),
        polled(3, type="pushevent"),
    ]
    polled_events += [
        polled(4, type=None),
        polled(5, type="IssuesEvent"),
        polled(6, " "),
    ]
    polled_df = make_dataframe(spark, polled_events, POLLED_EVENT)
    assert rows(filter_accepted_events(polled_df).select("receipt_id")) == [(0,), (6,)]
    assert rows(
        filter_accepted_events(polled_df, ["IssuesEvent"]).select("receipt_id")
    ) == [(5,)]


def test_collection_rerun_publishes_only_new_events(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    first_batch = [polled(1, "a", text="old")]
    second_batch = [polled(0, "a", text="edited"), polled(2, "b", text="new")]
    for polled_events in (first_batch, first_batch + second_batch, second_batch):
        collect_events(
            make_dataframe(spark, polled_events, POLLED_EVENT), topic, f"{tmp_path}/ids"
        )
    published_df = decode(topic.read(spark)).select(
        "msg_key", "event_id", "text_content"
    )
    assert rows(published_df) == [(b"a/b", "a", "a/b old"), (b"a/b", "b", "a/b new")]


def test_topic_is_reread_only_during_crash_recovery(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    original_publish = FolderTopic.publish

    def run_collector(ids: str) -> None:
        polled_df = make_dataframe(
            spark, [polled(*entry) for entry in enumerate(ids)], POLLED_EVENT
        )
        collect_events(polled_df, topic, f"{tmp_path}/ids")

    def publish_then_fail(*args) -> None:
        original_publish(*args)
        raise ConnectionError

    run_collector("a")
    with patch.object(FolderTopic, "read", side_effect=AssertionError):
        run_collector("ab")
        with patch.object(FolderTopic, "publish", publish_then_fail), pytest.raises(
            ConnectionError
        ):
            run_collector("bc")
    run_collector("acd")
    assert rows(decode(topic.read(spark)).select("event_id")) == list(zip("abcd"))


def test_message_encoding_round_trips_events(spark, data_dir):
    messages = encode_topic_messages(spark, data_dir).collect()
    events = [json.loads(row.msg_value) for row in messages]
    stored_events = read_table(spark, data_dir, "event_records").collect()
    assert Counter(tuple(record.values()) for record in events) == Counter(
        map(tuple, stored_events)
    )
    for row, record in zip(messages, events, strict=True):
        assert tuple(record) == EVENT_FIELDS
        assert (row.event_id, row.msg_key) == (
            record["event_id"],
            record["repo_name"] or None,
        )
        assert {c for c in record["text_content"] or "" if not c.isascii()} <= set(
            row.msg_value
        )


def test_invalid_messages_are_quarantined_with_raw_bytes(spark, tmp_path):
    # Synthetic test payloads, deliberately corrupted.
    payloads = [event(), b"\xff\xfe", b"{}", event(repo=None), event(created_at="soon")]
    messages = [make_message(offset, value) for offset, value in enumerate(payloads)]
    validate_and_route_messages(
        make_dataframe(spark, messages, DELIVERED_MESSAGE), f"{tmp_path}/out"
    )

    events_df = spark.read.parquet(f"{tmp_path}/out/table=events")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/table=quarantine")
    assert rows(events_df.select("msg_offset", "text_content")) == [(0, "llm")]
    assert rows(quarantine_df.select("msg_offset", "status", "msg_value")) == [
        (offset, status, messages[offset]["msg_value"])
        for offset, status in enumerate(
            ["unreadable", "no_id", "no_repo", "bad_time"], start=1
        )
    ]


@pytest.mark.parametrize("hot_copies", [1, 600])
@pytest.mark.parametrize("single_ids", [0, 300])
def test_deduplicate_handles_edge_cases_regardless_of_key_skew(
    spark, single_ids, hot_copies
):
    # The invalid timestamps are synthetic. The first record for each ID is the one to keep.
    groups_and_version_counts = [
        ([event("exact")] * 3, 1),
        ([event("edited", "z"), event("edited", "a", 1), event("edited", "z", 2)], 2),
        (
            [
                event("zone", "z", collected_at="2026-03-02T01:00:00+02:00"),
                event("zone"),
            ],
            2,
        ),
        (
            [
                event("time", minutes=9),
                *(event("time", collected_at=invalid) for invalid in ("", None)),
            ],
            1,
        ),
        ([event("field", "z"), event("field", "a", repo=None)], 2),
        ([event("text", text) for text in ("", None, "a", "A", None)], 4),
        ([dict.fromkeys(EVENT_FIELDS) | {"event_id": " "}] * 2, 1),
        (
            [event("hot é", str(n % 50), n) for n in range(hot_copies)],
            min(hot_copies, 50),
        ),
        *(([event(str(n))], 1) for n in range(single_ids)),
    ]
    records = [
        record for group, _ in groups_and_version_counts for record in reversed(group)
    ]
    records += [event(None), event(""), {}] * 200
    assert rows(deduplicate(make_dataframe(spark, records))) == sorted(
        (*group[0].values(), len(group), version_count)
        for group, version_count in groups_and_version_counts
    )


@pytest.mark.parametrize("records", [[], [event(None), event(""), {}]])
def test_deduplicate_drops_events_without_ids(spark, records):
    assert rows(deduplicate(make_dataframe(spark, records))) == []


def test_merge_is_idempotent_for_repeated_and_overlapping_batches(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    table.start_from(make_dataframe(spark, [event("a", "stored")]))
    events = [event("a", "resent"), event("b", "first"), event("b", "second")]
    messages = [make_message(offset, value) for offset, value in enumerate(events)]
    for batch in (messages[:2], messages[:2], messages[1:], messages):
        table.merge(make_dataframe(spark, batch, DELIVERED_MESSAGE))
    table.start_from(make_dataframe(spark, [event("c")]))
    assert rows(
        table.read().select("event_id", "text_content", "origin", "topic_copies")
    ) == [
        ("a", "stored", "stored", 1),
        ("b", "first", "inserted", 2),
    ]


def test_merge_handles_out_of_order_offsets(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    offsets = [-1, 0, 1, 2, 63, 64, 65, 127, 128, 2**40]
    for batch in (offsets[5:], offsets[:5:2], offsets[:5], offsets):
        table.merge(
            make_dataframe(
                spark,
                [make_message(n, event(str(n))) for n in batch],
                DELIVERED_MESSAGE,
            )
        )
    message_counts = dict(rows(table.read().select("event_id", "topic_copies")))
    assert message_counts == {str(offset): 1 for offset in offsets}


def test_messages_arriving_mid_merge_are_deferred_to_next_merge(spark, tmp_path):
    messages = make_arrow_table(
        [make_message(n, event(str(n))) for n in range(9)], DELIVERED_MESSAGE
    )
    read_counter = tmp_path / "reads"
    read_counter.write_text("")

    def read_growing_topic(_):
        read_counter.write_text(read_counter.read_text() + ".")
        yield from messages.slice(0, len(read_counter.read_text())).to_batches()

    table = EventTable(spark, f"{tmp_path}/table")
    table.merge(
        spark.range(1, numPartitions=1).mapInArrow(
            read_growing_topic, DELIVERED_MESSAGE
        )
    )
    table.merge(spark.createDataFrame(messages))
    assert rows(table.read().select("topic_copies")) == [(1,)] * 9


def test_malformed_archive_lines_are_skipped(spark, tmp_path):
    # The truncated line is synthetic test data.
    lines = [
        json.dumps(feed_event("a")),
        '{"id": "cut',
        "",
        json.dumps(feed_event(7, "rag")),
    ]
    (tmp_path / "hour.json").write_text("\n".join(lines))
    events = normalize(read_feed_archive(spark, str(tmp_path)))
    assert rows(events.select("event_id", "text_content")) == [
        ("7", "a/b rag"),
        ("a", "a/b llm"),
    ]
