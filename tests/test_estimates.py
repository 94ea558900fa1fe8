"""Compare sketch estimates with exact results, including at sizes that force approximation."""

from collections import defaultdict
from math import ceil, floor

import pytest

from techtide.operators import sketches
from techtide.plans import estimates
from tests.comparison import rows, run_sql


def select(data_dir: str, columns: str) -> list[tuple]:
    return rows(
        run_sql(data_dir, f"WITH ${{stored_mentions}} SELECT {columns} FROM mentions")
    )


def approx_count(count: int, scale: int | None = None):
    return pytest.approx(count, abs=max(2, 0.05 * (scale or count)))


def test_collection_lag(spark, data_dir):
    sql = """
        SELECT ${instant(created_at)}::DATE,
            (epoch_us(${instant(collected_at)}) - epoch_us(${instant(created_at)})) / 1e6 AS delay
        FROM event_records WHERE delay IS NOT NULL
    """
    lags_by_day = defaultdict(list)
    for day, lag in rows(run_sql(data_dir, sql)):
        lags_by_day[day].append(lag)
    result = rows(estimates.approx_collection_lag(spark, data_dir))
    assert [row[0] for row in result] == list(lags_by_day)
    for day, event_count, slow_count, max_lag, *quantiles in result:
        lags = sorted(lags_by_day[day])
        assert (event_count, slow_count, max_lag) == (
            len(lags),
            sum(lag > 120 for lag in lags),
            lags[-1],
        )
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = floor((prob - 0.005) * event_count)
            max_rank = ceil((prob + 0.005) * event_count)
            assert (
                lags[max(min_rank, 1) - 1]
                <= estimate
                <= lags[min(max_rank, event_count) - 1]
            )


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate 400,000 mentions of two keywords, with three high-frequency repositories.

    Each keyword has 200,000 distinct accounts, half of which also mention the other keyword.
    """
    return spark.range(400_000).selectExpr(
        "if(id < 200000, 'llm', 'rag') AS keyword",
        "string(if(id < 200000, id, id - 100000)) AS actor_login",
        """CASE WHEN id % 1000 < 300 THEN 'hot' WHEN id % 1000 < 305 THEN 'just enough'
            WHEN id % 1000 < 308 THEN 'too few' ELSE string(id) END AS repo_name""",
        "timestamp_seconds(id % 2 * 86400) AS event_time",
    )


def test_sketches_stay_accurate_and_compact_at_high_cardinality(crowd):
    summaries = sketches.daily_summaries(crowd)
    assert max(len(row.accounts) for row in summaries.collect()) < 20_000
    second_day_df = sketches.rolling_reach(summaries).where(
        "event_day = DATE '1970-01-02'"
    )
    assert rows(second_day_df.drop("event_day")) == [
        (keyword, 200_000, approx_count(138_403), approx_count(200_000))
        for keyword in ("llm", "rag")
    ]
    assert rows(sketches.audience_overlap(crowd, ["rag", "llm", "gpt"])) == [
        ("llm", "rag", approx_count(300_000), approx_count(100_000, 300_000))
    ]
    assert rows(sketches.find_heavy_hitters(crowd)) == [
        ("hot", pytest.approx(120_000, abs=400), 400_000),
        ("just enough", pytest.approx(2000, abs=400), 400_000),
    ]
