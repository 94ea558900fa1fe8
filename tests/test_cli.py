"""End-to-end CLI tests, from raw feed pages to each output."""

import json
from argparse import ArgumentTypeError
from datetime import timedelta

import pytest

from techtide.cli import build_parser, duration, main
from techtide.jobs.backfill import read_mention_table
from techtide.jobs.dashboard import read_report
from techtide.jobs.event_table import EventTable
from techtide.serving.key_value import FileKeyValueStore
from techtide.serving.store import ServingStore
from techtide.settings import KEYWORD_METRIC, STAR, TOTAL_METRIC
from tests.builders import event, feed_event, aware_timestamp, make_page, write_tables
from tests.comparison import rows


def run(command: str) -> None:
    main(command.split())


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    """Create a data directory containing a topic with two push events and one star event."""
    later_event = feed_event("b", "llm rag", created_at=aware_timestamp(5).isoformat())
    events = [feed_event("a"), later_event, feed_event("c", type=STAR)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"),
        feed_pages=[make_page(1, events)],
        event_records=[event(text="ChatGPT")],
        stored_scores=[{"metric": TOTAL_METRIC, "member_name": "", "score": 10}],
    )
    run(
        f"collect --pages {data_dir}/feed_pages.parquet --topic {data_dir}/topic --ids {data_dir}/ids"
    )
    return data_dir


def test_duration_parsing():
    assert [duration(text) for text in ("30s", "2 minutes", "1 hour")] == [
        timedelta(seconds=seconds) for seconds in (30, 120, 3600)
    ]
    with pytest.raises(ArgumentTypeError):
        duration("5ms")


def test_stream_command_defaults():
    options = build_parser().parse_args("stream --topic t --store s".split())
    intervals = (options.window, options.lateness, options.trigger)
    assert [interval.total_seconds() for interval in intervals] == [60, 120, 30]


def test_topic_to_dashboard_end_to_end(spark, data, tmp_path, capsys):
    store_arg = f"--store {tmp_path}/store"
    run(f"seed-store --source {data} {store_arg}")
    run(f"stream --topic {data}/topic {store_arg} --mirror {tmp_path}/mirror --once")
    run(f"dashboard {store_arg} --report {tmp_path}/report --select rag")
    stdout = capsys.readouterr().out
    assert "|2|rag|1|" in stdout.replace(" ", "")
    assert "|1|llm|2|" not in stdout.replace(" ", "")
    headline = read_report(spark, f"{tmp_path}/report").headline.first()
    assert (headline.total_events, headline.latest_label) == (13, "+3 events")
    mirrored_scores = FileKeyValueStore(spark, f"{tmp_path}/mirror").read().scores
    assert (TOTAL_METRIC, "", 13) in rows(mirrored_scores)


def test_dashboard_applies_size_limits_and_shows_latest_points(spark, tmp_path, capsys):
    scores = [
        {"metric": KEYWORD_METRIC, "member_name": f"word{n}", "score": n}
        for n in range(5)
    ]
    entries = [
        {
            "entry_id": day,
            "entry_json": json.dumps({"timestamp": f"2026-03-0{day}T12:00:00Z"}),
        }
        for day in range(1, 6)
    ]
    store_dir = write_tables(tmp_path, stored_scores=scores, timeline_entries=entries)
    files_before = sorted(tmp_path.rglob("*"))
    run(f"dashboard --store {store_dir} --ranking-size 2 --timeline-size 3")
    stdout = capsys.readouterr().out
    assert [f"word{n}" in stdout for n in (2, 3, 4)] == [False, True, True]
    assert [f"2026-03-0{day}" in stdout for day in (3, 4, 5)] == [False, True, True]
    assert sorted(tmp_path.rglob("*")) == files_before


def test_quarantine_repair_and_restatement(spark, data, tmp_path):
    run(
        f"quarantine --topic {data}/topic --output {tmp_path}/late --lateness 30s --once"
    )
    run(f"repair --output {tmp_path}/late")
    input_args = (
        f"--events {data}/event_records.parquet --vocabulary {data}/vocabulary.parquet"
    )
    run(f"restate {input_args} --history {tmp_path}/history")
    assert spark.read.parquet(f"{tmp_path}/late/counts").count() == 3
    assert spark.read.parquet(f"{tmp_path}/history/mentions").count() == 2


@pytest.mark.parametrize(
    ("view", "shown"),
    [
        ("csv", "a/b"),
        ("closed-windows", "true"),
        ("leaderboard", "rag"),
        ("distinct-events", "|2 "),
        ("first-use", "rag"),
        ("sessions", "a/b"),
        ("trending", "a/b"),
        ("stars", "a/b"),
    ],
)
def test_live_views(data, tmp_path, capsys, view, shown):
    run(f"watch {view} --topic {data}/topic --output {tmp_path} --once")
    assert shown in capsys.readouterr().out


def test_streaming_collector_populates_event_table(spark, data, tmp_path):
    topic_arg = f"--topic {tmp_path}/topic"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for ids in ("ba", "cb"):
        (landing_dir / f"{ids}.json").write_text(
            json.dumps(list(map(feed_event, ids)), indent=2)
        )
    run(
        f"collect-stream --page-files {landing_dir} {topic_arg} --output {tmp_path}/seen --once"
    )
    run(
        f"merge-events {topic_arg} --table {tmp_path}/all --start-from {data}/event_records.parquet"
    )
    run(f"check-topic {topic_arg} --output {tmp_path}/checked")
    assert EventTable(spark, f"{tmp_path}/all").read().count() == 4
    assert spark.read.parquet(f"{tmp_path}/checked/table=events").count() == 3


def test_batch_commands_on_stored_tables(spark, data, tmp_path):
    input_args = (
        f"--events {data}/event_records.parquet --vocabulary {data}/vocabulary.parquet"
    )
    run(f"export {input_args} --to {tmp_path}/export")
    run(f"merge-scores {input_args} --store {tmp_path}/store --delivery monday")
    run(
        f"backfill --pages {data}/feed_pages.parquet --table {tmp_path}/days --last-day 2026-03-02"
    )
    run(f"query top_keywords --data {data} --output {tmp_path}/top")
    run(f"publish --store {tmp_path}/store --to {tmp_path}/copy")
    stored_scores = rows(ServingStore(spark, f"{tmp_path}/store").metrics().scores)
    for name in ("export", "copy"):
        assert (
            rows(FileKeyValueStore(spark, f"{tmp_path}/{name}").read().scores)
            == stored_scores
        )
    assert read_mention_table(spark, f"{tmp_path}/days").count() == 3
    assert rows(spark.read.parquet(f"{tmp_path}/top")) == [
        (1, "gpt", 1),
        (2, "chatgpt", 1),
    ]


def test_saved_relevance_model_scores_unlabeled_events(spark, tmp_path):
    labels = {"rag over embeddings": True, "garage storage": False}
    data_dir = write_tables(
        tmp_path,
        reviewed_events=[
            event(text=text, is_ai=is_ai) for text, is_ai in labels.items()
        ]
        * 20,
        event_records=[event(text=text) for text in labels],
    )
    model_arg = f"--model {data_dir}/model"
    run(f"train-relevance --reviews {data_dir}/reviewed_events.parquet {model_arg}")
    run(
        f"score-relevance --events {data_dir}/event_records.parquet {model_arg} --output {data_dir}/scored"
    )
    scored_df = spark.read.parquet(f"{data_dir}/scored").selectExpr(
        "text_content", "score > 0.5"
    )
    assert dict(rows(scored_df)) == labels
