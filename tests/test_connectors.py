"""Tests for the Kafka and Redis connectors. No servers are used; all addresses are placeholders."""

import sys
import time
from unittest.mock import Mock, patch
from urllib.parse import urlencode

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from techtide.jobs.dashboard import refresh_dashboard, view_dashboard
from techtide.operators.messages import decode, encode
from techtide.operators.scores import Metrics
from techtide.plans import serving
from techtide.schemas import DELIVERED_MESSAGE, EVENT_FIELDS, SCORE, TIMELINE_ENTRY
from techtide.serving.key_value import open_key_value_store
from techtide.serving.redis_store import RedisStore
from techtide.settings import (
    KEYWORD_METRIC,
    REPOSITORY_METRIC,
    TIMELINE_METRIC,
    TOTAL_METRIC,
)
from techtide.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests import fake_redis
from tests.builders import (
    event,
    make_dataframe,
    aware_timestamp,
    make_message,
    write_tables,
)
from tests.comparison import rows
from tests.fake_redis import FakeRedis

KAFKA_RECORD_SCHEMA = (
    "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
)


def test_open_topic_selects_backend_from_uri():
    assert open_topic("kafka://a:1,b:2/events") == KafkaTopic("a:1,b:2", "events")
    assert open_topic("kafka://a:1") == KafkaTopic("a:1", "github_events")
    assert open_topic("/data/topic") == FolderTopic("/data/topic")


def test_uri_options_are_passed_to_kafka_connector(spark):
    stream_options = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    common_options = {"kafka.security.protocol": "SSL"}
    topic = open_topic(f"kafka://a:1?{urlencode(stream_options | common_options)}")
    mock_spark = Mock()
    mock_spark.read = mock_spark.readStream
    mock_spark.read.load.return_value = make_dataframe(spark, [], KAFKA_RECORD_SCHEMA)
    topic.subscribe(mock_spark)
    with patch.object(DataFrameWriter, "save") as mock_save:
        topic.publish(topic.read(mock_spark))
    stream, batch, sink = (
        call.kwargs for call in mock_spark.read.load.mock_calls + mock_save.mock_calls
    )
    assert (stream_options | common_options).items() <= stream.items()
    for options in (batch, sink):
        assert common_options.items() <= options.items()
        assert "maxOffsetsPerTrigger" not in options


def test_events_round_trip_through_kafka(spark):
    topic = KafkaTopic("broker:9092")
    events = make_dataframe(spark, [event(text="é"), event(repo="")])
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        topic.publish(encode(events))
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "github_events",
        "kafka.retries": "5",
        "kafka.linger.ms": "200",
    }

    sent = mock_save.call_args.args[0]._df.toArrow().to_pylist()
    metadata = {"partition": 0, "offset": 5, "timestamp": aware_timestamp()}
    mock_spark = Mock()
    mock_spark.readStream.load.return_value = make_dataframe(
        spark, [r | metadata for r in sent], KAFKA_RECORD_SCHEMA
    )
    messages = topic.subscribe(mock_spark)
    expected_options = {
        "subscribe": "github_events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert (
        expected_options.items() <= mock_spark.readStream.load.call_args.kwargs.items()
    )
    assert messages.dtypes == make_dataframe(spark, [], DELIVERED_MESSAGE).dtypes
    assert [record["key"] for record in sent] == [b"o/x", None]
    assert rows(decode(messages).select(*EVENT_FIELDS)) == rows(events)


@pytest.fixture
def store(spark, tmp_path) -> RedisStore:
    cloudpickle.register_pickle_by_value(fake_redis)
    return RedisStore(spark, lambda: FakeRedis(tmp_path))


def metrics(spark, scores: list[tuple], entries: list[tuple]) -> Metrics:
    timeline = spark.createDataFrame(entries, TIMELINE_ENTRY)
    return Metrics(spark.createDataFrame(scores, SCORE), timeline)


def test_redis_stores_metrics_as_sorted_sets_counter_and_list(spark, store, tmp_path):
    stale_scores = [(KEYWORD_METRIC, "stale", 9), (REPOSITORY_METRIC, "o/stale", 9)]
    store.replace(metrics(spark, stale_scores, [(1, "stale")]))

    scores = [
        (KEYWORD_METRIC, "llm", 2),
        (KEYWORD_METRIC, "rag", 1),
        (TOTAL_METRIC, "", 3),
    ]
    store.replace(metrics(spark, scores, []))
    assert FakeRedis(tmp_path).content() == {
        KEYWORD_METRIC: {"llm": 2, "rag": 1},
        TOTAL_METRIC: 3,
    }

    increments = [(KEYWORD_METRIC, "llm", 3), (TOTAL_METRIC, "", 3)]
    for _ in range(2):
        store.add(metrics(spark, increments, [(1, "older"), (2, "newer")]), "second")
    assert store.state() == "second"
    assert FakeRedis(tmp_path).content() == {
        KEYWORD_METRIC: {"llm": 5, "rag": 1},
        TOTAL_METRIC: 6,
        TIMELINE_METRIC: ["newer", "older"],
    }


def test_redis_batch_writes_are_atomic(spark, store, tmp_path, tmp_path_factory):
    initial_members = [
        (KEYWORD_METRIC, "gpt"),
        (REPOSITORY_METRIC, "o/old"),
        (TOTAL_METRIC, ""),
    ]
    texts = ["llm rag", "nothing", "llm"]
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"),
        stored_scores=[
            {"metric": key, "member_name": name, "score": 7}
            for key, name in initial_members
        ],
        timeline_entries=[
            {"entry_id": n, "entry_json": "unreadable"} for n in range(999)
        ],
        topic_messages=[
            make_message(n, event(text=t), minutes=1440 * n)
            for n, t in enumerate(texts)
        ],
    )
    result_df = serving.publish_batches_whole(spark, data_dir, store)
    assert [(day.day, *totals) for day, *totals in rows(result_df)] == [
        (2, 9, 9, 9, 2, 1000, 2),
        (4, 10, 10, 10, 2, 1000, 1),
    ]

    def summarize_snapshot(snapshot: dict) -> tuple:
        sums = (
            sum(snapshot.get(key, {}).values())
            for key in (KEYWORD_METRIC, REPOSITORY_METRIC)
        )
        return (
            *sums,
            snapshot.get(TOTAL_METRIC, 0),
            len(set(snapshot.get(TIMELINE_METRIC, []))),
        )

    observed_states = set(map(summarize_snapshot, FakeRedis(tmp_path).history()))
    assert observed_states == {
        (0, 0, 0, 0),
        (7, 7, 7, 1),
        (9, 9, 9, 2),
        (10, 10, 10, 3),
    }


def test_dashboard_view_fetches_only_displayed_rows(spark, store):
    scores = [(REPOSITORY_METRIC, f"o/{n}", n // 2) for n in range(50)]
    store.replace(metrics(spark, scores, [(n, "{}") for n in range(50)]))
    assert [df.count() for df in store.leaders(3, 2)] == [3, 2]
    with patch.object(RedisStore, "read", side_effect=AssertionError):
        top_repos_df = view_dashboard(store, ranking_size=3).repositories
    assert rows(top_repos_df.select("place", "repository")) == [
        (1, "o/49"),
        (2, "o/48"),
        (3, "o/47"),
    ]


def test_metrics_round_trip_through_redis_with_paginated_reads(spark, store):
    assert list(map(rows, store.read())) == [[], []]

    names = ["", "é/😀", *(f"o/{n}" for n in range(20))]
    scores = [(REPOSITORY_METRIC, name, len(name)) for name in names]
    scores += [(KEYWORD_METRIC, "llm", 2**40), (TOTAL_METRIC, "", 0)]
    expected = metrics(spark, scores, [(0, "older"), (1, "newer")])
    store.replace(expected)
    assert list(map(rows, store.read(members_per_request=3))) == list(
        map(rows, expected)
    )


def test_redis_read_raises_on_concurrent_modification(spark, store):
    with patch.object(
        FakeRedis, "get", lambda *_: str(time.time_ns()).encode(), create=True
    ):
        with pytest.raises(RuntimeError, match="changed"):
            store.read()


def test_dashboard_reads_directly_from_redis(spark, store, tmp_path_factory):
    store.replace(
        metrics(spark, [(KEYWORD_METRIC, "llm", 2), (TOTAL_METRIC, "", 2)], [])
    )
    with patch.object(RedisStore, "at", return_value=store):
        report = refresh_dashboard(
            spark, "redis://cache", str(tmp_path_factory.mktemp("report"))
        )
    assert rows(report.headline.select("total_events", "top_keywords")) == [
        (2, "llm=2")
    ]


def test_redis_store_uses_redis_package_and_raises_if_missing(spark):
    with patch.dict(sys.modules, redis=Mock()):
        open_key_value_store(spark, "redis://cache:6379").connect()
        sys.modules["redis"].Redis.from_url.assert_called_once_with(
            "redis://cache:6379"
        )
    with patch.dict(sys.modules, redis=None), pytest.raises(
        RuntimeError, match="'redis' package"
    ):
        open_key_value_store(spark, "redis://cache:6379")
