"""Test reports on small synthetic datasets against hand-computed expected values."""

import json
from datetime import date

import pytest

from techtide.plans import collection, mentions, rankings, serving, trends
from techtide.settings import KEYWORD_METRIC, REPOSITORY_METRIC, TOTAL_METRIC
from tests.builders import (
    at,
    event,
    feed_event,
    aware_timestamp,
    make_page,
    polled,
    write_tables,
)
from tests.comparison import rows

HOUR, DAY, WEEK = 60, 24 * 60, 7 * 24 * 60


def march_date(day: int) -> date:
    """Return a date in March 2026. The test events start on Monday, March 2."""
    return date(2026, 3, day)


@pytest.fixture
def report(spark, tmp_path):
    vocabulary = [
        {"keyword": "llm", "list_position": 1},
        {"keyword": "rag", "list_position": 2},
    ]

    def run_report(query, events=(), **tables) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, vocabulary=vocabulary, event_records=list(events), **tables
        )
        return rows(query(spark, data_dir))

    return run_report


def test_weekly_movers_compare_with_previous_calendar_week(report):
    event_specs = [
        ("llm", 0),
        ("llm rag", WEEK - 1),
        ("llm", WEEK),
        ("", WEEK),
        ("rag", 3 * WEEK),
    ]
    assert report(
        trends.weekly_keyword_movers, [event("1", *spec) for spec in event_specs]
    ) == [
        (march_date(2), "llm", 2, 0, None, 1.0, 1),
        (march_date(2), "rag", 1, 0, None, 0.5, 2),
        (march_date(9), "llm", 1, 2, -0.5, 0.5, 1),
        (march_date(9), "rag", 0, 1, -1.0, 0.0, 2),
        (march_date(23), "llm", 0, 0, None, 0.0, 2),
        (march_date(23), "rag", 1, 0, None, 1.0, 1),
    ]


def test_burst_requires_five_mentions_and_four_times_trailing_24h_mean(report):
    hourly_counts = [
        ("llm", 0, 30),
        ("llm", 24, 5),
        ("llm", 49, 4),
        ("rag", 0, 31),
        ("rag", 24, 5),
    ]
    events = [
        event("1", text, hour * HOUR)
        for text, hour, count in hourly_counts
        for _ in range(count)
    ]
    assert report(trends.keyword_bursts, events) == [
        (at(0), "llm", 30, 0, None),
        (at(0), "rag", 31, 0, None),
        (at(DAY), "llm", 5, 30, 4.0),
    ]


def test_hourly_series_zero_fills_empty_hours_but_skips_empty_days(report):
    events = [event(minutes=minute) for minute in (HOUR, HOUR, DAY, 3 * DAY)]
    series = {row[:2]: row[2:] for row in report(trends.hourly_keyword_series, events)}
    assert len(series) == 2 * 3 * 24
    assert [
        series["llm", at(minute)] for minute in (0, HOUR, DAY, DAY + HOUR, 3 * DAY)
    ] == [
        (0, 0, 0),
        (2, 2 / 24, 2),
        (1, 3 / 24, 3),
        (0, 1 / 24, 3),
        (1, 1 / 24, 4),
    ]
    assert series["rag", at(DAY)] == (0, 0, 0)


def test_weekly_profile_spans_monday_to_sunday_in_utc(report):
    events = [event(text="llm rag"), event(text="", minutes=WEEK), event(minutes=-1)]
    profile = report(trends.weekday_hour_profile, events)
    assert len(profile) == 168
    assert profile[:2] == [(1, 0, 2, 1, 2, 0.5), (1, 1, 0, 0, 0, None)]
    assert profile[-1] == (7, 23, 1, 1, 1, 1.0)


ADOPTION_EVENTS = [
    event(minutes=day * DAY, repo=repo)
    for day, repo in [(0, "a"), (0, "a"), (0, ""), (1, "A"), (3, "a"), (3, "A")]
]


def test_uptake_counts_each_repository_as_new_once(report):
    assert report(trends.keyword_uptake_curve, ADOPTION_EVENTS) == [
        ("llm", march_date(2), 2, 2, 2),
        ("llm", march_date(3), 1, 1, 3),
        ("llm", march_date(5), 2, 0, 3),
    ]


def test_retention_cohorts_are_keyed_by_first_mention_date(report):
    assert report(trends.keyword_retention_cohorts, ADOPTION_EVENTS) == [
        ("llm", march_date(2), 0, 2, 2, 1.0),
        ("llm", march_date(2), 3, 1, 2, 0.5),
        ("llm", march_date(3), 0, 1, 1, 1.0),
        ("llm", march_date(3), 2, 1, 1, 1.0),
    ]


def test_switch_requires_first_keyword_to_end_before_second_starts(report):
    switched = [event("1", "llm", 0, "left"), event("2", "rag", HOUR, "left")]
    overlapping = [
        event("3", "llm", 0, "both"),
        event("4", "llm rag", 2 * HOUR, "both"),
    ]
    events = [*switched, *overlapping, event("5", "llm rag", 0, "at once")]
    assert report(trends.keyword_transitions, events) == [("llm", "rag", 2, 1, 1.5)]


def test_concentration_reports_repository_shares_and_bot_mentions(report):
    repo_by_login = {"x[bot]": "a", "x[Bot]": "a", None: "b", "[bot]x": "c"}
    events = [
        event(repo=repo, actor_login=login) for login, repo in repo_by_login.items()
    ]
    assert report(trends.keyword_concentration, events) == [
        ("llm", 4, 1, 0.5, 0.375, 1)
    ]


def test_leaderboard_includes_previous_day_rank_outside_top_ten(report):
    events = [event(repo=name) for name in "abcdefghijkl"]
    events += [event(minutes=DAY, repo=name) for name in "aaz"] + [
        event(minutes=3 * DAY, repo="a")
    ]
    assert report(rankings.daily_repo_leaderboard, events) == [
        *(
            (march_date(2), rank, name, 1, None, 0)
            for rank, name in enumerate("lkjihgfedc", 1)
        ),
        (march_date(3), 1, "a", 2, 12, 1),
        (march_date(3), 2, "z", 1, None, 0),
        (march_date(5), 1, "a", 1, None, 0),
    ]


def make_collected_event(minutes: float, batch: int, text: str = "llm") -> dict:
    return event(
        text=text,
        minutes=minutes,
        collected_at=aware_timestamp(seconds=30 * batch).isoformat(),
    )


LATE_ARRIVAL_EVENTS = [
    make_collected_event(10, batch=0),
    make_collected_event(0, batch=0),
    make_collected_event(99, batch=0, text="no mention"),
    *(make_collected_event(minutes, batch=1) for minutes in (-1, 7.99, 8)),
    event(minutes=8, collected_at="unknown"),
]


def test_mention_is_late_once_watermark_reaches_window_end(report):
    assert report(mentions.late_mention_audit, LATE_ARRIVAL_EVENTS) == [
        (at(-1), "llm", 0, 1),
        (at(0), "llm", 1, 0),
        (at(7), "llm", 0, 1),
        (at(8), "llm", 1, 0),
        (at(10), "llm", 1, 0),
    ]


def test_longer_watermark_delay_drops_fewer_mentions(report):
    assert report(mentions.lateness_limit_tradeoff, LATE_ARRIVAL_EVENTS) == [
        (30, 5, 3, 0.6),
        (120, 5, 2, 0.4),
        (600, 5, 1, 0.2),
        (3600, 5, 0, 0.0),
        (86400, 5, 0, 0.0),
    ]


def test_page_overlap_checks_earlier_pages_across_all_event_types(report):
    issue = feed_event("issue", type="IssuesEvent")
    pages = [
        make_page(1, [feed_event("a"), feed_event("a"), issue]) | {"rate_remaining": 7},
        make_page(2, [feed_event("b"), issue], minutes=DAY),
        make_page(3, [feed_event("c")], status=500, minutes=DAY),
    ]
    assert report(collection.daily_feed_health, feed_pages=pages) == [
        (march_date(2), 1, 0, 1, 1, 7),
        (march_date(3), 2, 1, 0, 1, None),
    ]


def test_duplicate_is_at_risk_after_dedup_ttl_expires(report):
    polled_events = [
        polled(n, "a", minutes) for n, minutes in enumerate([0, 0, 10, 59])
    ]
    at_risk_by_ttl = {60: 2, 600: 2, 3600: 0, 21600: 0, 86400: 0}
    expected = [
        (ttl_seconds, 3, count) for ttl_seconds, count in at_risk_by_ttl.items()
    ]
    assert report(collection.id_memory_tradeoff, raw_events=polled_events) == expected


def test_score_audit_reports_missing_metric(report):
    members = {KEYWORD_METRIC: "llm", TOTAL_METRIC: ""}
    scores = [
        {"metric": metric, "member_name": name, "score": 4}
        for metric, name in members.items()
    ]
    assert report(serving.stored_score_audit, stored_scores=scores) == [
        (KEYWORD_METRIC, 1, 4, 0),
        (REPOSITORY_METRIC, 0, 0, -4),
        (TOTAL_METRIC, 1, 4, 0),
    ]


def make_timeline_entry(entry_id: int, minutes: float = 0, **fields) -> dict:
    snapshot = {"timestamp": aware_timestamp(minutes).isoformat(), **fields}
    return {"entry_id": entry_id, "entry_json": json.dumps(snapshot)}


def test_timeline_audit_distinguishes_restarts_replays_and_clock_jumps(report):
    history = [(0, 5), (1, 6), (2, 6), (12, 0), (11, 1)]
    entries = [
        make_timeline_entry(n, minutes, batch_id=batch)
        for n, (minutes, batch) in enumerate(history)
    ]
    assert report(serving.timeline_run_audit, timeline_entries=entries) == [
        (march_date(2), 5, 1, 1, 1, 600.0)
    ]


def test_timeline_count_accepts_whole_numbers_and_integer_strings(report):
    counts = [3, 3.0, "3", 3.5, "3.0", None, "many", True]
    entries = [
        make_timeline_entry(n, ai_event_count=count) for n, count in enumerate(counts)
    ] + [make_timeline_entry(9)]
    series = report(serving.activity_timeline, timeline_entries=entries)
    assert [(row[0], row[3]) for row in series] == [(0, 3), (1, 3), (2, 3), (9, 0)]
