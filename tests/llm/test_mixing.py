"""Tests for source mixing with pivotal rounding."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from techtide.llm import pivotal_rounding, queries
from techtide.llm.mixing import cyclic_weights, mix_sources, plan_mix
from techtide.llm.pivotal_rounding import pivotal_step
from tests.comparison import rows
from tests.llm.corpora import make_documents, table

WEIGHTS_SCHEMA = "source string, weight double"
FRACTION = st.floats(0.001, 0.999)
SIZE = st.integers(1, 1000)


def assert_near_targets(plan) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        deviation = sum(row.taken for row in source_rows) - source_rows[0].target
        assert abs(deviation) <= max(row.size for row in source_rows) / 2 + 1e-6


@given(FRACTION, SIZE, FRACTION, SIZE)
def test_pivotal_step_preserves_mass_and_expectation_and_rounds_one_value(
    frac_a, size_a, frac_b, size_b
):
    draws = (np.arange(400) + 0.5) / 400
    outcomes = np.array(
        [pivotal_step(frac_a, size_a, frac_b, size_b, draw) for draw in draws]
    )
    assert np.all((outcomes >= 0) & (outcomes <= 1))
    assert np.all(np.isin(outcomes, [0, 1]).any(axis=1))
    mass = frac_a * size_a + frac_b * size_b
    assert np.allclose(outcomes @ [size_a, size_b], mass)
    assert outcomes.mean(axis=0) == pytest.approx([frac_a, frac_b], abs=0.003)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", "🙂", None, "B", "￮", "", "b"]
    docs_df = make_documents(
        spark, [(1, "x", source) for source in sources], "source string"
    )
    weights = dict(cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {"": 5, "B": 2, "b": 1, "￮": 5, "🙂": 2, None: 1}


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 10, "b": 100, "c": 390, None: 500}
    docs_df = make_documents(
        spark, [(1, "w " * n, source) for source, n in sizes.items()], "source string"
    )
    weights_df = table(spark, [("a", 5), ("b", 2), ("c", 1), (None, 1)], WEIGHTS_SCHEMA)
    targets = {
        row.source: row.target for row in plan_mix(docs_df, weights_df).collect()
    }
    assert targets == pytest.approx({"a": 30, "b": 300, "c": 335, None: 335})


def test_multilevel_rounding_meets_targets_and_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(pivotal_rounding, "FAN_IN", 12)
    rng = random.Random(1)
    records = [
        (n, "w " * rng.randint(1, 99), rng.choice("aaabbc")) for n in range(1500)
    ]
    docs_df = make_documents(
        spark, [*records, (-1, "w " * 200_000, "d")], "source string"
    )
    weights_df = table(
        spark, [("a", 1), ("b", 1), ("c", 0.1), ("d", 3)], WEIGHTS_SCHEMA
    )
    plan = sorted(plan_mix(docs_df, weights_df).collect())
    assert len(plan) == 1501
    assert_near_targets(plan)
    assert sorted(plan_mix(docs_df.repartition(3), weights_df).collect()) == plan


def test_plan_handles_edge_cases_and_mix_matches_plan(spark):
    edge_cases = [(1, None, "a"), (1, "", "blank"), (1, "u v w x", "unweighted")]
    docs_df = make_documents(
        spark, edge_cases + [(None, "x y", "a")] * 4, "source string"
    )
    weights_df = table(spark, [("a", 1), ("blank", 1), ("absent", 9)], WEIGHTS_SCHEMA)
    assert rows(plan_mix(docs_df, weights_df).select("source", "size", "copies")) == [
        ("a", 0, 0),
        *[("a", 2, 1)] * 2,
        *[("a", 2, 2)] * 2,
        ("blank", 0, 0),
        ("unweighted", 4, 0),
    ]
    mixed_df = mix_sources(docs_df, weights_df)
    assert mixed_df.columns == docs_df.columns
    assert rows(mixed_df.select("text")) == [("x y",)] * 6


def test_source_mix_query_meets_targets_within_tolerance(spark, small_dir):
    plan = queries.source_mix(spark, small_dir).collect()
    assert_near_targets(plan)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
