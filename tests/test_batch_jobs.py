"""Tests for batch job outputs and idempotency."""

import json
from datetime import date

from techtide.jobs.backfill import backfill_mentions, read_mention_table
from techtide.jobs.dashboard import read_report, refresh_dashboard
from techtide.jobs.end_to_end import run_all_stages
from techtide.jobs.export import export_metrics
from techtide.jobs.history import MentionHistory
from techtide.jobs.offline import replay_files
from techtide.operators.batches import (
    additive_scores,
    measure_overcount,
    running_counts,
    with_batch_id,
)
from techtide.operators.mentions import find_mentions
from techtide.operators.scores import compute_scores
from techtide.plans.inputs import batched_mentions, stored_mentions
from techtide.schemas import POLLED_EVENT
from techtide.serving.key_value import FileKeyValueStore
from techtide.serving.store import ServingStore
from techtide.serving.window_log import WindowLog
from techtide.settings import (
    DEFAULT_KEYWORDS,
    KEYWORD_METRIC,
    LATENESS,
    REPOSITORY_METRIC,
    TIMELINE_SIZE,
    TOTAL_METRIC,
)
from techtide.sources.json_files import read_event_files
from techtide.sources.tables import table_path
from techtide.streaming.windows import WindowCounts
from tests.builders import (
    at,
    event,
    feed_event,
    make_dataframe,
    make_page,
    polled,
    write_tables,
)
from tests.comparison import rows


def make_mentions(spark, *events: dict):
    return find_mentions(make_dataframe(spark, list(events)), DEFAULT_KEYWORDS)


def test_file_replay_gives_same_counts_in_batch_and_streaming(spark, tmp_path):
    events = [
        event("1", "Wire LangChain RAG to OpenAI embeddings", 0, "demo/search"),
        event("2", "", 1, "demo/llm-notes"),
        event("3", "Vector database for generative AI", 2, "demo/index"),
    ]
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "sound.json").write_text(
        json.dumps(events, indent=2), encoding="utf-8-sig"
    )
    # Synthetic test file, deliberately truncated.
    (input_dir / "cut.json").write_text(json.dumps(events)[:-1])

    counts = replay_files(spark, str(input_dir), f"{tmp_path}/counts")
    assert rows(counts.select("window_start", "matched_keyword", "repos")) == [
        *(
            (at(0), keyword, "demo/search")
            for keyword in ("embedding", "langchain", "openai", "rag")
        ),
        (at(1), "llm", "demo/llm-notes"),
        *(
            (at(2), keyword, "demo/index")
            for keyword in ("generative ai", "vector database")
        ),
    ]

    job = WindowCounts(spark, f"{tmp_path}/stream")
    stream = read_event_files(spark, str(input_dir), streaming=True)
    job.catch_up(find_mentions(stream, DEFAULT_KEYWORDS))
    assert rows(job.read().select(counts.columns[:4])) == rows(counts.drop("repos"))


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_archive(*texts: str):
        polled_events = [
            polled(day, str(day), text=text, created_at=f"2026-03-0{day}T23:59:59Z")
            for day, text in enumerate(texts, start=1)
        ]
        return make_dataframe(spark, polled_events, POLLED_EVENT)

    mentions_path = f"{tmp_path}/mentions"
    backfill_mentions(
        make_archive("llm", "llm", "llm", "llm"), DEFAULT_KEYWORDS, mentions_path
    )
    corrected_df = make_archive("rag", "rag", "nothing", "rag")
    for _ in range(2):
        backfill_mentions(
            corrected_df,
            DEFAULT_KEYWORDS,
            mentions_path,
            date(2026, 3, 2),
            date(2026, 3, 3),
        )
    assert rows(
        spark.read.parquet(mentions_path).select("event_day", "matched_keyword")
    ) == [
        (date(2026, 3, 1), "llm"),
        (date(2026, 3, 2), "rag"),
        (date(2026, 3, 4), "llm"),
    ]


def test_backfill_filters_on_utc_date_of_first_occurrence(spark, tmp_path):
    times = {
        "east": "2026-03-03T01:00:00+02:00",
        "west": "2026-03-01T23:00:00-02:00",
        "padded": " 2026-03-02",
        "edited": "2026-03-02",
        "other day": "2026-03-03",
    }
    polled_events = [
        polled(n, name, created_at=times[name]) for n, name in enumerate(times, start=1)
    ]
    archive = make_dataframe(
        spark,
        [*polled_events, polled(0, "edited", created_at="2025-01-01")],
        POLLED_EVENT,
    )
    backfill_mentions(
        archive, DEFAULT_KEYWORDS, str(tmp_path), date(2026, 3, 2), date(2026, 3, 2)
    )
    result_df = read_mention_table(spark, str(tmp_path)).select("event_id")
    assert rows(result_df) == [("east",), ("padded",), ("west",)]


def test_restatement_is_idempotent_and_searches_only_new_keywords(spark, tmp_path):
    def make_vocabulary(*keywords: str):
        return make_dataframe(
            spark, [{"keyword": keyword} for keyword in keywords], "keyword STRING"
        )

    history = MentionHistory(spark, str(tmp_path))
    events = [event("1", "llm rust"), event("2", "rag", repo="o/y")]
    history.start_from(make_dataframe(spark, events), make_vocabulary("llm", "rag"))
    # The extra event verifies that unchanged keywords are not searched again.
    restate_args = make_dataframe(spark, [*events, event("3", "llm")]), make_vocabulary(
        "llm", "rust", "rust"
    )
    assert rows(history.restate(*restate_args)) == [
        (KEYWORD_METRIC, "llm", 1, 0, 0, 1),
        (KEYWORD_METRIC, "rag", 1, 1, 0, 0),
        (KEYWORD_METRIC, "rust", 0, 0, 1, 1),
        (REPOSITORY_METRIC, "o/x", 1, 0, 1, 2),
        (REPOSITORY_METRIC, "o/y", 1, 1, 0, 0),
        (TOTAL_METRIC, "", 2, 1, 1, 2),
    ]
    history.restate(*restate_args)
    snapshot = history.tables.snapshot()
    assert snapshot.version == 2
    assert rows(snapshot.read("mentions").select("keyword")) == [("llm",), ("rust",)]
    assert [name for _, name, _ in rows(snapshot.read("scores"))] == [
        "llm",
        "rust",
        "o/x",
        "",
    ]


def test_merge_scores_is_idempotent_per_delivery(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    for delivery_id, text in [
        ("monday", "llm"),
        ("tuesday", "llm rag"),
        ("monday", "llm"),
    ]:
        store.merge_scores(
            compute_scores(make_mentions(spark, event(text=text))), delivery_id
        )
    assert rows(store.metrics().scores) == [
        (KEYWORD_METRIC, "llm", 2),
        (KEYWORD_METRIC, "rag", 1),
        (REPOSITORY_METRIC, "o/x", 3),
        (TOTAL_METRIC, "", 3),
    ]


def test_export_overwrites_existing_metrics(spark, small_dir, tmp_path):
    store = FileKeyValueStore(spark, str(tmp_path))
    exports = []
    for _ in range(2):
        export_metrics(stored_mentions(spark, small_dir), store)
        exports.append(list(map(rows, store.read())))
    assert exports[0] == exports[1]
    assert store.read().timeline.count() == TIMELINE_SIZE

    export_metrics(make_mentions(spark), store)
    assert list(map(rows, store.read())) == [[(TOTAL_METRIC, "", 0)], []]


def test_compaction_preserves_current_values_and_is_idempotent(
    spark, dirty_dir, tmp_path
):
    log = WindowLog(spark, str(tmp_path))
    log.append(running_counts(batched_mentions(spark, dirty_dir)))
    before = log.tables.snapshot()
    expected = rows(log.current().drop("is_closed"))
    for _ in range(2):
        log.compact(LATENESS)

    after = log.tables.snapshot()
    assert rows(log.current().drop("is_closed")) == expected
    assert (
        0
        < after.read("log").count()
        < after.read("base").count()
        < before.read("log").count()
    )
    assert after.version == 2


def test_summing_running_counts_overcounts(spark):
    batched_df = with_batch_id(
        make_mentions(spark, event(), event(minutes=0.1), event(minutes=0.5))
    )
    assert rows(measure_overcount(running_counts(batched_df))) == [("llm", 3, 5, 5 / 3)]
    assert [score for _, _, score in rows(additive_scores(batched_df))] == [5, 5, 5]


def test_dashboard_writes_report_tables(spark, small_dir, tmp_path):
    refresh_dashboard(spark, small_dir, str(tmp_path))
    report = read_report(spark, str(tmp_path))
    headline = report.headline.first()
    repositories = report.repositories.collect()
    points = report.timeline.toArrow().to_pydict()
    assert report.keywords.first().keyword == headline.top_technology
    assert [row.place for row in repositories] == list(range(1, 11))
    assert all(
        row.url == f"https://github.com/{row.repository}" for row in repositories
    )
    assert points["place"] == list(range(1, headline.timeline_points + 1))
    assert points["snapshot_time"] == sorted(points["snapshot_time"])


def test_dashboard_handles_missing_store(spark, tmp_path):
    report = refresh_dashboard(spark, f"{tmp_path}/absent", f"{tmp_path}/report")
    assert rows(report.headline) == [(0, "", "", "-", 0, 0, None, "-", True)]


def test_end_to_end_pipeline_is_idempotent(spark, tmp_path):
    pages = [
        make_page(1, [feed_event("a", "ChatGPT")]),
        make_page(2, [feed_event("b"), feed_event("a")]),
    ]
    pages_path = table_path(write_tables(tmp_path, feed_pages=pages), "feed_pages")
    first, second = (
        run_all_stages(spark, pages_path, f"{tmp_path}/work") for _ in range(2)
    )
    assert first.headline.first().total_events == 3
    assert list(map(rows, first)) == list(map(rows, second))
