"""Test that the main streaming job keeps exact scores across updates, late data, crashes and compaction."""

import json
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException

from techtide.operators.scores import Metrics
from techtide.operators.windows import Windowing
from techtide.schemas import DELIVERED_MESSAGE, SCORE, TIMELINE_ENTRY
from techtide.serving.key_value import FileKeyValueStore
from techtide.serving.store import ServingStore
from techtide.session import RECOMMENDED_SETTINGS
from techtide.settings import (
    KEYWORD_METRIC,
    MINUTE,
    REPOSITORY_METRIC,
    SECOND,
    TIMELINE_SIZE,
    TOTAL_METRIC,
)
from techtide.sources.table_group import Snapshot
from techtide.streaming import mention_job
from techtide.streaming.mention_job import MentionJob
from techtide.streaming.replay import crash_after_batch
from techtide.streaming.state import STATE_STORE_PROVIDER_KEY
from tests.builders import at, event, make_dataframe, make_message
from tests.comparison import rows
from tests.streams import FileStreamSource

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, DELIVERED_MESSAGE)


@pytest.fixture
def store(spark, tmp_path) -> ServingStore:
    return ServingStore(spark, f"{tmp_path}/store")


def make_batch(*minutes: float, text: str = "llm", repo: str = "o/x") -> list[dict]:
    return [
        make_message(0, event(text=text, minutes=minute, repo=repo))
        for minute in minutes
    ]


def total(store: ServingStore) -> int:
    return {metric: score for metric, _, score in rows(store.metrics().scores)}[
        TOTAL_METRIC
    ]


def read_snapshots(store: ServingStore) -> list[dict]:
    return [json.loads(entry) for _, entry in rows(store.metrics().timeline)]


def test_mention_is_counted_once_across_window_updates(inbox, store):
    stream = inbox.add(
        make_batch(0.1, 0.2),
        make_batch(0.3, text="plain"),
        make_batch(0.4, text="llm rag"),
    )
    MentionJob(store).catch_up(stream)
    assert rows(store.metrics().scores) == [
        (KEYWORD_METRIC, "llm", 3),
        (KEYWORD_METRIC, "rag", 1),
        (REPOSITORY_METRIC, "o/x", 4),
        (TOTAL_METRIC, "", 4),
    ]
    assert [tuple(entry.values())[1:] for entry in read_snapshots(store)] == [
        (0, 2, {"llm": 2}),
        (2, 2, {"llm": 1, "rag": 1}),
    ]


def test_additive_mode_recounts_each_updated_window_and_keyword(inbox, store):
    first_batch = make_batch(0.1, 0.2) + make_batch(0.1, text="rag") + make_batch(1)
    MentionJob(store, additive=True).catch_up(
        inbox.add(first_batch, make_batch(0.4, repo="o/y"))
    )
    assert rows(store.metrics().scores) == [
        (KEYWORD_METRIC, "llm", 6),
        (KEYWORD_METRIC, "rag", 1),
        (REPOSITORY_METRIC, "o/x", 6),
        (REPOSITORY_METRIC, "o/y", 1),
        (TOTAL_METRIC, "", 7),
    ]
    assert [entry["ai_event_count"] for entry in read_snapshots(store)] == [4, 3]


def test_late_mentions_are_counted_correctly_across_compactions(
    inbox, store, monkeypatch
):
    monkeypatch.setattr(mention_job, "BATCHES_PER_COMPACTION", 2)
    # The watermark lags by one batch: the minute 0 window accepts the third batch, but not the fourth.
    stream = inbox.add(
        make_batch(0.1, 0.2), make_batch(10.5), make_batch(0.8), make_batch(0.9, 8.1)
    )
    MentionJob(store).catch_up(stream)
    counts = rows(store.window_counts().select("window_start", "event_count"))
    assert counts == [(at(0), 3), (at(8), 1), (at(10), 1)]
    assert [entry["ai_event_count"] for entry in read_snapshots(store)] == [2, 1, 1, 1]
    assert store.tables.read("scores").count() == 3
    assert total(store) == 5


@pytest.mark.parametrize(
    "settings",
    [RECOMMENDED_SETTINGS, {STATE_STORE_PROVIDER_KEY: HDFS_STATE_STORE_PROVIDER}],
    ids=["on disk", "on the heap"],
)
def test_batch_replay_after_crash_is_idempotent(
    inbox, store, tmp_path, set_conf, settings
):
    for name, value in settings.items():
        set_conf(name, value)
    stream = inbox.add(make_batch(0.1), make_batch(0.2, 0.3), make_batch(0.4))
    crash_after_batch(MentionJob(store), stream, batch_id=1)
    assert total(store) == 3
    assert [file.name for file in tmp_path.glob("store/_checkpoint/commits/[0-9]")] == [
        "0"
    ]

    MentionJob(store).catch_up(stream)
    assert total(store) == 4
    assert [entry["ai_event_count"] for entry in read_snapshots(store)] == [1, 2, 1]
    assert rows(store.window_counts().select("event_count")) == [(4,)]
    assert store.tables.version() == 3


def test_sliding_windows_do_not_inflate_scores(inbox, store):
    windowing = Windowing(length=5 * MINUTE, slide=2 * MINUTE)
    MentionJob(store, windowing=windowing).catch_up(
        inbox.add(make_batch(4.5), make_batch(5.5))
    )
    assert total(store) == 2
    assert rows(store.window_counts().select("window_start", "event_count")) == [
        (at(0), 1),
        (at(2), 2),
        (at(4), 2),
    ]


def test_job_resumes_from_seeded_store_and_trims_timeline(spark, inbox, store):
    scores = make_dataframe(
        spark, [{"metric": TOTAL_METRIC, "member_name": "", "score": 40}], SCORE
    )
    entries = [
        {"entry_id": n, "entry_json": json.dumps({"old": n})} for n in range(1200)
    ]
    store.start_from(Metrics(scores, make_dataframe(spark, entries, TIMELINE_ENTRY)))
    MentionJob(store).catch_up(inbox.add(make_batch(1, 2)))
    timeline = read_snapshots(store)
    assert total(store) == 42
    assert len(timeline) == TIMELINE_SIZE
    assert (timeline[0], timeline[-1]["ai_event_count"]) == ({"old": 201}, 2)


def test_mirror_stays_in_sync_with_processing_time_trigger(
    spark, inbox, store, tmp_path
):
    mirror = FileKeyValueStore(spark, f"{tmp_path}/mirror")
    stream = inbox.add(make_batch(0, text="llm gpt"), make_batch(0.5, 1, repo="o/y"))
    query = MentionJob(store, mirror=mirror).start(stream, trigger=SECOND)
    query.processAllAvailable()
    query.stop()
    assert total(store) == 4
    assert rows(mirror.read().scores) == rows(store.metrics().scores)
    assert read_snapshots(mirror) == read_snapshots(store)


def test_mirror_resyncs_after_late_attachment_or_missed_batch(
    spark, inbox, store, tmp_path
):
    kv_store = FileKeyValueStore(spark, f"{tmp_path}/mirror")
    mirror = Mock(wraps=kv_store)
    MentionJob(store).catch_up(inbox.add(make_batch(0)))
    MentionJob(store, mirror=mirror).catch_up(
        inbox.add(make_batch(0, text="rag", repo="o/y"))
    )
    assert rows(kv_store.read().scores) == rows(store.metrics().scores)
    assert [name for _, name, _ in rows(mirror.add.call_args.args[0].scores)] == [
        "rag",
        "o/y",
        "",
    ]

    mirror.add.side_effect = ConnectionError
    with pytest.raises(StreamingQueryException):
        MentionJob(store, mirror=mirror).catch_up(inbox.add(make_batch(1)))
    MentionJob(store, mirror=kv_store).catch_up(inbox.add())
    assert total(store) == 3
    assert rows(kv_store.read().scores) == rows(store.metrics().scores)
    assert read_snapshots(kv_store) == read_snapshots(store)


def test_job_without_watermark_is_stateless_and_reads_no_history(inbox, store):
    stream = inbox.add(make_batch(*range(500)), make_batch(0, 499))
    with patch.object(Snapshot, "read", side_effect=AssertionError):
        query = MentionJob(store, windowing=Windowing(lateness=None)).start(
            stream, trigger=None
        )
        query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert total(store) == 502


def test_counts_mentions_before_unix_epoch(inbox, store):
    timestamps = ["0001-01-01T00:00:00Z", "1969-12-31T23:00:00Z", "2026-03-02"]
    MentionJob(store).catch_up(
        inbox.add([make_message(0, event(created_at=ts)) for ts in timestamps])
    )
    assert total(store) == 3


def test_store_rejects_stream_with_different_checkpoint(inbox, store, tmp_path):
    stream = inbox.add(make_batch(0))
    MentionJob(store).catch_up(stream)
    conflicting_query = MentionJob(store).start(
        stream, trigger=None, checkpoint=f"{tmp_path}/new"
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        conflicting_query.awaitTermination()
    assert total(store) == 1


def test_store_rejects_changed_windowing_and_resumes_with_original(inbox, store):
    MentionJob(store).catch_up(inbox.add(make_batch(0)))
    stream = inbox.add(make_batch(0.5))
    with pytest.raises(StreamingQueryException, match="other settings"):
        MentionJob(store, windowing=Windowing(length=5 * MINUTE)).catch_up(stream)
    MentionJob(store, windowing=Windowing(slide=MINUTE)).catch_up(stream)
    assert rows(store.window_counts().select("window_end", "event_count")) == [
        (at(1), 2)
    ]
