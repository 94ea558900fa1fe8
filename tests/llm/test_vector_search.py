"""Tests for exact top-k search using vector-approximation files (VA-files)."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from techtide.llm import vector_search
from techtide.llm.vector_search import Page, top_inner_products
from tests.comparison import rows
from tests.llm.corpora import add_conflicting_columns, table


def make_vectors(spark, records, element_type: str = "long"):
    return add_conflicting_columns(
        table(spark, records, f"vec_id long, embedding array<{element_type}>")
    )


@pytest.mark.parametrize(("reach", "cell_bits"), [(2, 1), (1000, 4)])
def test_multi_block_search_matches_brute_force(
    spark, monkeypatch, many_partitions, reach, cell_bits
):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 200)
    matrix = np.random.default_rng(reach).integers(-reach, reach + 1, (600, 8))
    matrix[::3], matrix[10] = matrix[0], 0
    vectors_df = make_vectors(spark, enumerate(matrix.tolist()))
    expected = [
        (query_id, rank, neighbor_id, -neg_score)
        for query_id in range(0, 600, 10)
        for rank, (neg_score, neighbor_id) in enumerate(
            sorted(
                (-int(matrix[query_id] @ matrix[n]), n)
                for n in range(600)
                if n != query_id
            )[:5],
            1,
        )
    ]
    result_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), 5, cell_bits=cell_bits
    )
    assert rows(result_df) == expected


def test_score_bounds_prune_most_exact_vector_reads():
    matrix = np.random.default_rng(0).normal(size=(4000, 64))
    batch = pa.record_batch({"vec_id": np.arange(4000), "embedding": matrix.tolist()})
    [page_batch] = vector_search._build_pages(iter([batch]), cell_bits=6)
    page = Page(matrix.dtype, *(column[0] for column in page_batch))
    page.scores = Mock(wraps=page.scores)
    [lower_bounds], [upper_bounds] = page.bounds(matrix[:1])
    top_k = vector_search._TopK(matrix[0], 5)
    top_k.visit(page, lower_bounds, upper_bounds, page.ids != 0)
    assert np.all(
        (lower_bounds <= matrix @ matrix[0]) & (matrix @ matrix[0] <= upper_bounds)
    )
    assert top_k.ids.tolist() == np.argsort(-matrix @ matrix[0])[1:6].tolist()
    assert sum(len(call.args[1]) for call in page.scores.mock_calls) < 200


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [4.0]),
        (3, []),
        (4, [0.5, 1, 9]),
    ]
    invalid = [
        (5, None),
        (6, [1, None]),
        (7, [math.nan, 1]),
        (8, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    vectors_df = make_vectors(spark, valid + invalid, "double")
    result_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id > 4"), 5
    )
    assert rows(result_df) == [(1, 1, 2, 3.0), (1, 2, 4, 2.5), (1, 3, 3, 0.0)]


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    vectors_df = make_vectors(
        spark, [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**62, 0]), (4, [-(2**62), 0])]
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id = 1"), 4, exclude_own=False
    )
    assert rows(result_df.drop("query_id")) == [
        (1, 3, 2**63 - 1),
        (2, 2, 2**60 + 2),
        (3, 1, 2**60 + 1),
        (4, 4, 1 - 2**63),
    ]
