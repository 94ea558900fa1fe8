"""Tests for SimHash fingerprints, the covering code and near-duplicate clustering."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from techtide.llm import queries, simhash
from techtide.llm.covering_code import Block, split_into_blocks
from techtide.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from tests.comparison import rows
from tests.llm.corpora import make_documents, random_text, read_table_rows, table


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "one",
        "Two\tWORDS",
        "a b c d",
        "a b c d e",
        "É é " * 9,
        random_text(1, 70_000),
    ],
    ids=range(8),
)
def test_fingerprint_sets_bits_by_strict_majority_of_shingles(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("threshold", [0, 1, 2])
def test_probes_exactly_the_codewords_within_radius_plus_threshold(spark, threshold):
    block, word = Block(range(9), threshold), col("id")
    word_rows = (
        spark.range(512).select(word, block.syndrome(word), block.trips(word)).collect()
    )
    codewords = [word for word, syndrome, _ in word_rows if syndrome == 0]
    assert len(codewords) == 64
    for word, _, (nearest_offset, *probe_offsets) in word_rows:
        assert word ^ nearest_offset in codewords and nearest_offset.bit_count() <= 1
        expected = [
            codeword
            for codeword in codewords
            if hamming_distance(codeword, word) <= 1 + threshold
        ]
        assert sorted(word ^ offset for offset in probe_offsets) == expected


def test_rejects_covering_code_with_excessive_replication():
    with pytest.raises(ValueError, match="more blocks"):
        split_into_blocks(4, 1)[0].offsets()


@pytest.mark.parametrize(("limit", "blocks"), [(4, 3), (4, 2), (1, 1), (6, 4)])
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, tmp_path, limit, blocks
):
    monkeypatch.setattr(simhash, "TILE_SIDE", 30)
    rng, fingerprints = random.Random(limit), set()
    for cluster_size in [400, *[4] * 100]:
        center = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, limit)) for _ in range(cluster_size)
        )
        fingerprints |= {
            (center ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    edges = rows(
        find_similarity_edges(
            fingerprints_df, split_into_blocks(limit, blocks), limit, str(tmp_path)
        )
    )
    pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= limit
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_clusters_edge_cases_and_keeps_one_row_per_cluster(spark):
    text = random_text(1, 3000)
    edge_cases = [
        (1, None),
        (2, " "),
        (None, text),
        (7, text),
        (5, text + " x"),
        (5, text + " x"),
    ]
    docs_df = make_documents(
        spark, [*edge_cases, (5, "something else"), (None, "alone")]
    )
    assert rows(find_near_duplicates(docs_df).select("doc_id", "component_id")) == [
        (None, None),
        (None, 5),
        (1, 1),
        (2, 1),
        *[(5, 5)] * 3,
        (7, 5),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(rows(deduped_df.select("doc_id", "text"))) == {
        (None, "alone"),
        (1, None),
        (5, text + " x"),
        (5, "something else"),
    }
    assert deduped_df.count() == 4


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    records = read_table_rows(small_dir, "documents")
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in records
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (n, f"{fingerprints[n]:016x}", component_ids[n], component_ids[n] == n)
        for n in sorted(fingerprints)
    ]
    assert rows(queries.near_copies(spark, small_dir)) == expected
