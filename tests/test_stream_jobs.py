"""Tests for the collector and streaming jobs across micro-batches and restarts."""

import csv
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest

from techtide.operators.ingest import explode_page_events
from techtide.operators.mentions import find_mentions, matched_events, searched_events
from techtide.operators.messages import decode
from techtide.operators.windows import Windowing
from techtide.plans.collection import stream_dedup_bounded_state
from techtide.schemas import DELIVERED_MESSAGE, FEED_PAGE, POLLED_EVENT
from techtide.settings import DEFAULT_KEYWORDS, MINUTE, STAR
from techtide.sources.topics import FolderTopic
from techtide.streaming.closed_windows import ClosedWindows
from techtide.streaming.collector import Collector
from techtide.streaming.csv_fallback import CsvFallback
from techtide.streaming.distinct_events import DistinctEvents
from techtide.streaming.first_use import FirstUseAlerts
from techtide.streaming.late_mentions import QuarantinedCounts
from techtide.streaming.leaderboard import Leaderboard
from techtide.streaming.progress import logged_progress
from techtide.streaming.replay import crash_after_batch
from techtide.streaming.repositories import (
    RepoSessions,
    StarsAfterPush,
    TrendingRepositories,
)
from techtide.streaming.state import STATE_STORE_PROVIDER_KEY
from techtide.streaming.windows import WindowCounts
from tests.builders import at, event, feed_event, make_message, make_page, polled
from tests.comparison import rows, run_sql
from tests.streams import FileStreamSource

NO_WATERMARK_WINDOWING = Windowing(lateness=None)


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


def find_default_mentions(events_df):
    return find_mentions(events_df, DEFAULT_KEYWORDS)


def test_collector_deduplicates_across_restarts(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, POLLED_EVENT)
    batch = [
        polled(2, "a", text="second"),
        polled(1, "a", text="first"),
        polled(3, "b", type="x"),
    ]
    Collector(spark, output, memory=None).catch_up(source.add(batch))

    collector = Collector(spark, output, memory=None)
    collector.catch_up(
        source.add([polled(4, "a", 9000), polled(5, "b", 9000, text="admitted")])
    )
    collector.catch_up(source.add())
    assert rows(collector.read().select("event_id", "text_content")) == [
        ("a", "a/b first"),
        ("b", "a/b admitted"),
    ]
    assert rows(spark.read.parquet(output).select("event_id", "batch")) == [
        ("a", 0),
        ("b", 1),
    ]


def test_output_is_readable_as_parquet_after_many_batches_and_replay(
    spark, tmp_path, output
):
    stream = FileStreamSource(spark, tmp_path, POLLED_EVENT).add(
        *([polled(n, str(n))] for n in range(10))
    )
    crash_after_batch(Collector(spark, output), stream, batch_id=8)
    Collector(spark, output).catch_up(stream)
    assert rows(spark.read.parquet(output).select("event_id")) == list(
        zip("0123456789")
    )


def test_collector_dedup_state_expires_after_one_hour(spark, tmp_path, output):
    stream = FileStreamSource(spark, tmp_path, POLLED_EVENT).add(
        [polled(1, "soon", 59.9, created_at="1999-01-01"), polled(2, "later", 59.9)],
        [polled(3, "soon", 119.8)],
        [polled(4, "later", 600)],
    )
    collector = Collector(spark, output)
    query = collector.start(stream, trigger=None)
    query.awaitTermination()
    assert rows(collector.read().select("event_id")) == [
        ("later",),
        ("later",),
        ("soon",),
    ]
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 2
    assert "rocksdbSstFileSize" in state["customMetrics"]
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_collector_publishes_late_arriving_event(spark, tmp_path, output):
    batches = [
        [polled(1, "a", 900)],
        [polled(2, "b", 901)],
        [polled(3, "straggler", 0)],
    ]
    collector = Collector(spark, output)
    collector.catch_up(FileStreamSource(spark, tmp_path, POLLED_EVENT).add(*batches))
    assert rows(collector.read().select("event_id")) == [("a",), ("b",), ("straggler",)]


def test_bounded_state_dedup_allows_duplicates_only_after_ttl(spark, data_dir):
    max_counts_sql = """
        WITH copies AS (
            SELECT id,
                epoch_us(polled_at) - min(epoch_us(polled_at)) OVER (PARTITION BY id) AS delay
            FROM raw_events WHERE ${is_admitted}
        )
        SELECT id, 1 + count(*) FILTER (delay >= 3600e6) FROM copies GROUP BY id
    """
    max_counts = dict(rows(run_sql(data_dir, max_counts_sql)))
    published_counts = dict(rows(stream_dedup_bounded_state(spark, data_dir)))
    assert published_counts.keys() == max_counts.keys()
    assert all(
        1 <= published_counts[event_id] <= max_counts[event_id]
        for event_id in max_counts
    )


def test_collector_publishes_deduplicated_page_events_to_topic(spark, tmp_path, output):
    a, b, c = map(feed_event, "abc")
    pages = FileStreamSource(spark, tmp_path, FEED_PAGE).add(
        [make_page(1, [b, a, a])], [make_page(2, [c, b])]
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    crash_after_batch(
        Collector(spark, output, topic=topic), explode_page_events(pages), batch_id=0
    )
    Collector(spark, output, topic=topic).catch_up(explode_page_events(pages))
    assert rows(decode(topic.read(spark)).select("event_id")) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_watermark_persists_across_restarts(spark, inbox, output):
    batch = [event(minutes=minute) for minute in (7.5, 8.5, 10)]
    WindowCounts(spark, output).catch_up(
        find_default_mentions(inbox.add(batch + [event(text="", minutes=99)]))
    )
    job = WindowCounts(spark, output)
    job.catch_up(
        find_default_mentions(inbox.add([event(minutes=7.99), event(minutes=8)]))
    )
    counts = rows(job.read().select("window_start", "event_count"))
    assert counts == [(at(7), 1), (at(8), 2), (at(10), 1)]


def test_late_rows_and_slow_batches_are_logged(spark, inbox, output, caplog):
    stream = inbox.add(
        [event(minutes=10)], [event(minutes=10)], [event(), event(minutes=10)]
    )
    with caplog.at_level("INFO", "techtide"), logged_progress(
        spark, timedelta(milliseconds=1)
    ):
        WindowCounts(spark, output).catch_up(find_default_mentions(stream))
    assert "Batch 2 read 2 rows" in caplog.text
    assert [line for line in caplog.messages if "too late" in line] == [
        "Batch 2 had 1 groups too late for its state"
    ]
    assert "Batch 0 took longer than the trigger interval" in caplog.messages


def test_closed_windows_are_appended_once(spark, inbox, output):
    job = ClosedWindows(spark, output)
    job.catch_up(
        find_default_mentions(inbox.add([event(text="llm gpt"), event(minutes=2.99)]))
    )
    assert job.read().isEmpty()
    job.catch_up(find_default_mentions(inbox.add([event(minutes=3)])))
    job.catch_up(find_default_mentions(inbox.add([event(text="gpt")])))
    assert rows(job.read()) == [(at(0), "gpt", 1, False), (at(0), "llm", 1, True)]


def test_pre_epoch_mentions_are_not_dropped_as_late(spark, inbox, output):
    times = [datetime(1, 1, 1), datetime(1969, 12, 31, 23), at(0)]
    stream = find_default_mentions(
        inbox.add([event(created_at=f"{time.isoformat()}Z") for time in times])
    )
    counts_job = WindowCounts(spark, f"{output}/all")
    closed_job = ClosedWindows(spark, f"{output}/closed")
    for job, expected in [(counts_job, times), (closed_job, times[:2])]:
        job.catch_up(stream)
        assert rows(job.read().select("window_start", "event_count")) == [
            (t, 1) for t in expected
        ]


def test_late_mentions_are_quarantined_and_repair_is_idempotent(
    spark, tmp_path, output
):
    stream = FileStreamSource(spark, tmp_path, DELIVERED_MESSAGE).add(
        [make_message(0, event(minutes=7.5)), make_message(1, event(minutes=10))],
        [
            make_message(2, event(minutes=7.99), partition=4),
            make_message(3, event(minutes=8)),
        ],
    )
    crash_after_batch(QuarantinedCounts(spark, output), stream, batch_id=1)
    job = QuarantinedCounts(spark, output)
    job.catch_up(stream)
    assert rows(job.read().drop("keyword")) == [(at(7), 1), (at(8), 1), (at(10), 1)]
    assert rows(job.quarantine()) == [(4, 2, "llm", at(7.99), at(7), at(8))]
    for _ in range(2):
        job.repair()
    assert rows(job.read().drop("keyword")) == [(at(7), 2), (at(8), 1), (at(10), 1)]


def test_invalid_window_config_is_rejected(spark, output):
    with pytest.raises(ValueError, match="slide"):
        Windowing(length=MINUTE, slide=2 * MINUTE)
    with pytest.raises(ValueError, match="lateness"):
        ClosedWindows(spark, output, NO_WATERMARK_WINDOWING)


def test_leaderboard_retains_counts_for_keywords_outside_top_n(spark, inbox, output):
    job = Leaderboard(spark, output, NO_WATERMARK_WINDOWING, size=2)
    first_batch = [event(text="rag llm gpt"), event(minutes=5)]
    job.catch_up(find_default_mentions(inbox.add(first_batch, [event(text="gpt")])))
    assert rows(job.read().drop("window_end")) == [
        (at(0), 1, "gpt", 2),
        (at(0), 2, "rag", 1),
        (at(5), 1, "llm", 1),
    ]


def test_csv_round_trips_arbitrary_repository_names(spark, inbox, output):
    rng = Random(3)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "N",
        "é",
        "😀",
        "\x00",
        "\x1a",
    ]
    names = ["", "\\N", '""', "null"]
    names += ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(600)]
    events = [event(minutes=minute, repo=name) for minute, name in enumerate(names)]
    job = CsvFallback(spark, output, NO_WATERMARK_WINDOWING)
    job.catch_up(find_default_mentions(inbox.add(events, events)))
    assert rows(job.read().select("window_start", "event_count", "repos")) == [
        (at(minute), 2, f"{name},{name}") for minute, name in enumerate(names)
    ]
    csv_rows = []
    for path in Path(output).glob("batch=1/*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            csv_rows += csv.DictReader(csv_file)
    assert sorted(row["repo_name"] for row in csv_rows) == sorted(names)


@pytest.mark.parametrize(
    "windowing", [Windowing(), NO_WATERMARK_WINDOWING], ids=["bounded", "unbounded"]
)
def test_redelivered_event_adds_only_new_keywords(spark, inbox, output, windowing):
    job = DistinctEvents(spark, output, windowing)
    stream = inbox.add([event("a"), event("a")], [event("a", "llm rag"), event("")])
    job.catch_up(matched_events(stream, DEFAULT_KEYWORDS))
    assert rows(job.read()) == [(at(0), 2, 3)]


def test_only_first_message_per_keyword_triggers_alert(spark, tmp_path, output):
    stream = FileStreamSource(spark, tmp_path, DELIVERED_MESSAGE).add(
        [
            make_message(0, event("other partition"), partition=1),
            make_message(9, event("first", minutes=5)),
        ],
        [make_message(10, event("older event", "llm rag", minutes=-50), minutes=1)],
    )
    crash_after_batch(
        FirstUseAlerts(spark, output), find_default_mentions(decode(stream)), batch_id=0
    )
    job = FirstUseAlerts(spark, output)
    job.catch_up(find_default_mentions(decode(stream)))
    alerts = rows(spark.read.parquet(output).select("keyword", "event_id"))
    assert alerts == [("llm", "first"), ("rag", "older event")]


def test_late_mention_merges_two_sessions(spark, inbox, output):
    job = RepoSessions(spark, output)
    job.catch_up(
        find_default_mentions(
            inbox.add([event(minutes=minute) for minute in (0, 60, 90.001)])
        )
    )
    assert job.read().count() == 3
    job.catch_up(find_default_mentions(inbox.add([event(text="llm gpt", minutes=30)])))
    assert rows(job.read()) == [
        ("o/x", at(0), at(60), 4, 2),
        ("o/x", at(90.001), at(90.001), 1, 1),
    ]


def test_stars_join_pushes_regardless_of_arrival_order(spark, inbox, output):
    star = event("star", "", minutes=25, event_type=STAR)
    job = StarsAfterPush(spark, output)
    stream = inbox.add(
        [event(minutes=25), event(minutes=25.001), event(minutes=20, repo="o/y")],
        [star, event(text="plain", minutes=24)],
        [star, event(minutes=15), event(minutes=15), event(minutes=14.999)],
        [event(minutes=31)],
    )
    job.catch_up(searched_events(stream, DEFAULT_KEYWORDS))
    assert rows(job.read()) == [("star", "o/x", at(25), 3, at(25))]


def test_scores_decay_without_overflow_over_long_time_spans(spark, inbox, output):
    day, decade = 1440, 3650 * 1440
    job = TrendingRepositories(spark, output)
    stream = inbox.add(
        [event(minutes=decade), event(minutes=decade - 2 * day, repo="o/y")],
        [event(minutes=0), event(minutes=decade - day)],
    )
    job.catch_up(find_default_mentions(stream))
    assert rows(job.read()) == [
        ("o/x", pytest.approx(1.5), 3, at(decade)),
        ("o/y", pytest.approx(0.25), 1, at(decade - 2 * day)),
    ]
