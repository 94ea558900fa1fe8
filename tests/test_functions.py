"""Tests for timestamp and JSON column expressions."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import isnotnull

from techtide.functions import times
from techtide.functions.strict_json import parse_object, parse_object_array
from techtide.settings import MINUTE
from tests.builders import make_dataframe
from tests.comparison import rows


def evaluate(spark, texts, expression) -> list:
    records = [
        {"position": position, "text": text} for position, text in enumerate(texts)
    ]
    result_df = make_dataframe(spark, records, "position INT, text STRING").select(
        "position", expression
    )
    return [value for _, value in rows(result_df)]


def test_parse_time_normalizes_valid_timestamps_to_utc(spark):
    expected = {
        "2026-03-02T07:00:00+07:00": datetime(2026, 3, 2),
        "2026-03-01T16:00:00-0800": datetime(2026, 3, 2),
        "2026-03-02T00:00:00.25Z": datetime(2026, 3, 2, microsecond=250_000),
        "2026-03-02T00:00:00.9999999Z": datetime(2026, 3, 2, microsecond=999_999),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30": datetime(2026, 3, 8, 2, 30),
        "\t2026-03-02 \n": datetime(2026, 3, 2),
        " 2026-03-02T01:00:00Z\r\n": datetime(2026, 3, 2, 1),
    }
    assert evaluate(spark, expected, times.parse_time("text")) == list(
        expected.values()
    )


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    texts = [None, "", "now", "epoch", "2026", "10:15:00", "T10:15:00Z", "2026-02-30"]
    texts += [
        "2026-03-02T25:00:00Z",
        "2026-03-02T10:00:00 Europe/Paris",
        "05.03.2026 14h20",
    ]
    assert evaluate(spark, texts, times.parse_time("text")) == [None] * len(texts)


def test_date_parts_use_utc_including_before_epoch(spark):
    timestamp_col = times.parse_time("text")
    texts = ["2026-03-08T02:30:59.75Z", "1969-12-31T23:59:30Z"]
    expected = [
        (times.utc_day(timestamp_col), [date(2026, 3, 8), date(1969, 12, 31)]),
        (times.utc_hour(timestamp_col), [2, 23]),
        (times.utc_week_start(timestamp_col), [date(2026, 3, 2), date(1969, 12, 29)]),
        (times.period_number(timestamp_col, MINUTE), [29548950, -1]),
        (
            times.format_iso_time(timestamp_col),
            ["2026-03-08T02:30:59.75+00:00", "1969-12-31T23:59:30+00:00"],
        ),
        (
            times.format_display_time(timestamp_col),
            ["2026-03-08 02:30:59 UTC", "1969-12-31 23:59:30 UTC"],
        ),
    ]
    for expression, values in expected:
        assert evaluate(spark, texts, expression) == values


def test_parse_object_extracts_schema_fields(spark):
    expected = {
        "{}": {"a": None, "n": None},
        ' {"extra": [1], "a": "é"}\n': {"a": "é", "n": None},
        '{"a": 12, "n": 12}': {"a": "12", "n": 12},
        '{"n": {"a": "inner"}, "a": "outer"}': {"a": "outer", "n": None},
    }
    parsed = parse_object("text", "a STRING, n BIGINT")
    assert evaluate(spark, expected, parsed) == list(expected.values())


def test_parse_object_returns_null_for_malformed_or_non_object_json(spark):
    # Synthetic test inputs, including deliberately malformed JSON.
    texts = [
        None,
        "",
        "null",
        "42",
        '[{"a": "x"}]',
        "{'a': 'x'}",
        '{"a": NaN}',
        '{"a": "x",}',
    ]
    texts += ['{"a": "x"} tail', '{"a": "x"},{"a": "y"}', '{"a": "x"}]', '{"n": 1 x}']
    texts += [
        '{"a": "x"}],"x":[1',
        '{"a": "x"}],"complete":true} junk',
        '{},{"a": "y"}]} junk',
    ]
    assert evaluate(spark, texts, parse_object("text", "a STRING, n BIGINT")) == [
        None
    ] * len(texts)


@pytest.mark.parametrize(
    ("parse", "document"),
    [
        (parse_object, {"a": "x", "inner": {"list": [{"n": 1}, {"n": 2}]}}),
        (parse_object_array, [{"a": "x", "inner": {"list": [{"n": 1}]}}, {"a": "y"}]),
    ],
)
def test_json_truncated_at_any_position_returns_null(spark, parse, document):
    text = json.dumps(document)
    prefixes = [text[:length] for length in range(len(text) + 1)]
    parsed = parse("text", "a STRING, inner STRUCT<list ARRAY<STRUCT<n BIGINT>>>")
    assert evaluate(spark, prefixes, isnotnull(parsed)) == [False] * len(text) + [True]


def test_parse_object_array_preserves_positions_of_non_object_elements(spark):
    texts = ['[{"a": "x"}, 3, null, ["y"], {"a": "z"}]', "[]", '{"a": "x"}']
    values = parse_object_array("text", "a STRING")["a"]
    assert evaluate(spark, texts, values) == [["x", None, None, None, "z"], [], None]
