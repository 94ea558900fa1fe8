"""Near-duplicate detection using SimHash fingerprints bucketed by covering-code anchors."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from techtide.llm.batches import (
    Batches,
    group_starts,
    map_batches,
    chunk_by_weight,
    concat_ranges,
    text_udf,
    align_batches_to_groups,
)
from techtide.llm.covering_code import Block, split_into_blocks
from techtide.llm.documents import select_kept_documents, row_key, utf8
from techtide.llm.steps import checkpoint_step
from techtide.operators.graph.components import connected_components
from techtide.operators.joins import skew_aware_join
from techtide.sources.scratch import temporary_folder

SEED = 42

# A skewed anchor is split into tiles of about this many build rows by this many probe rows.
TILE_SIDE = 2048
# Skew is estimated from a 1-in-N sample of fingerprints. This only affects tile sizes.
_SKEW_SAMPLE_STEP = 32
_PAIRS_PER_CHUNK = 1 << 19
_SHINGLES_PER_CHUNK = 1 << 15

_ANCHOR_KEYS = ["block", "anchor"]
_TILE_KEYS = [*_ANCHOR_KEYS, "tile"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    blocks: int | None = None,
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Returns one row per input row: ``doc_id``, its 64-bit ``fingerprint``, the smallest id in its
    component as ``component_id``, and whether the document is ``kept``. Fingerprints match at a
    Hamming distance of at most ``max_distance``. Null and empty texts have fingerprint zero, which
    is matched like any other. Duplicate rows get the same result; a component's id is null only if
    all its rows have null ids. Other columns are ignored; empty input produces empty output.

    ``blocks`` affects only cost, not results. At a distance of 4, the default of three replicates
    a fingerprint to 32 anchors and compares it with 1 in 5,000 others. Two blocks give 188 anchors
    and 1 in 700,000, which is cheaper above roughly a billion distinct fingerprints.
    """
    flagged = _mark_near_duplicates(documents, shingle_words, max_distance, blocks)
    return flagged.select("row.doc_id", "fingerprint", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    blocks: int | None = None,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, with all its columns."""
    return select_kept_documents(
        documents, _mark_near_duplicates(documents, shingle_words, max_distance, blocks)
    )


def _mark_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int, blocks: int | None
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    spark = documents.sparkSession
    code_blocks = split_into_blocks(max_distance, blocks or max_distance // 2 + 1)
    simhash_udf = text_udf(
        spark, lambda texts: [fingerprint(t, shingle_words) for t in texts], "long"
    )
    fingerprinted = checkpoint_step(
        documents.select(
            row_key().alias("row"), simhash_udf(utf8()).alias("fingerprint")
        )
    )
    with temporary_folder(spark, "simhash") as scratch_dir:
        first_rows = checkpoint_step(
            fingerprinted.groupBy("fingerprint").agg(F.min("row").alias("first")),
            scratch_dir,
        )
        edges = checkpoint_step(
            find_similarity_edges(first_rows, code_blocks, max_distance, scratch_dir),
            scratch_dir,
        )
        representatives = checkpoint_step(
            _component_representatives(first_rows, edges, scratch_dir)
        )
    return skew_aware_join(fingerprinted, representatives, "fingerprint").select(
        "row",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("row") == col("leader")).alias("kept"),
    )


def _component_representatives(
    first_rows: DataFrame, edges: DataFrame, scratch_dir: str
) -> DataFrame:
    """Map each distinct fingerprint to the smallest row key in its connected component."""
    endpoints = edges.select(explode(array("low", "high")).alias("node"))
    nodes = first_rows.withColumnRenamed("fingerprint", "node").join(
        endpoints, "node", "left_semi"
    )
    components = checkpoint_step(
        connected_components(nodes, edges, scratch_dir), scratch_dir
    )
    representatives = components.groupBy("group").agg(F.min("first").alias("leader"))
    assignments = skew_aware_join(components, representatives, "group").selectExpr(
        "node AS fingerprint", "leader"
    )
    return first_rows.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    code_blocks: Sequence[Block],
    max_distance: int,
    scratch_dir: str,
) -> DataFrame:
    """Return ``low``-``high`` edges with the same connectivity as all matching fingerprint pairs.

    At each anchor, the fingerprints assigned to it (build side) are compared with all that probe
    it (probe side). Tasks emit only spanning forests, never all pairs of a dense component.
    """
    sample = fingerprints.where(
        xxhash64("fingerprint", lit("census")) % _SKEW_SAMPLE_STEP == 0
    )
    skewed_anchors = checkpoint_step(
        _find_skewed_anchors(_replicate_to_anchors(sample, code_blocks)), scratch_dir
    )
    tiled = _assign_tiles(
        _replicate_to_anchors(fingerprints, code_blocks), skewed_anchors
    )
    sorted_tiles = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
        "anchor", "block", "tile", "visits"
    )
    compare = partial(_compare_tiles, max_distance=max_distance)
    return map_batches(sorted_tiles, compare, "low long, high long").distinct()


def _replicate_to_anchors(
    fingerprints: DataFrame, code_blocks: Sequence[Block]
) -> DataFrame:
    fingerprint_col = col("fingerprint")
    block_structs = [
        struct(
            lit(block_index).alias("block"),
            block.part(fingerprint_col).alias("part"),
            block.trips(fingerprint_col).alias("trips"),
        )
        for block_index, block in enumerate(code_blocks)
    ]
    return (
        fingerprints.select(fingerprint_col, inline(array(*block_structs)))
        .select(
            fingerprint_col,
            "block",
            "part",
            posexplode("trips").alias("trip", "offset"),
        )
        .select(
            fingerprint_col,
            "block",
            col("part").bitwiseXOR(col("offset")).alias("anchor"),
            (col("trip") > 0).alias("visits"),
        )
    )


def _find_skewed_anchors(sample: DataFrame) -> DataFrame:
    """Find anchors whose tile grid needs multiple build-side ``rows`` or probe-side ``columns``."""

    def estimate_splits(side_filter: Column) -> Column:
        return floor(count_if(side_filter) * _SKEW_SAMPLE_STEP / TILE_SIDE) + 1

    is_probe = col("visits")
    return (
        sample.groupBy(*_ANCHOR_KEYS)
        .agg(
            estimate_splits(~is_probe).alias("rows"),
            estimate_splits(is_probe).alias("columns"),
        )
        .where(col("rows") * col("columns") > 1)
    )


def _assign_tiles(replicas: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Replicate build records across a row of the anchor's grid and probe records down a column."""
    num_rows, num_columns = (
        coalesce(dimension, lit(1)) for dimension in ("rows", "columns")
    )
    is_probe = col("visits")
    step = col("step")
    salt = xxhash64("fingerprint")
    steps = sequence(lit(0), when(is_probe, num_rows).otherwise(num_columns) - 1)
    row = when(is_probe, step).otherwise(pmod(salt, num_rows))
    column = when(is_probe, pmod(salt, num_columns)).otherwise(step)
    return (
        replicas.join(skewed_anchors, _ANCHOR_KEYS, "left")
        .withColumn("step", explode(steps))
        .select(
            *_ANCHOR_KEYS,
            (row * num_columns + column).alias("tile"),
            "visits",
            "fingerprint",
        )
    )


def _compare_tiles(batches: Batches, *, max_distance: int) -> Iterator[np.ndarray]:
    forest = np.empty((2, 0), np.int64)
    for batch in align_batches_to_groups(batches, _TILE_KEYS):
        for pairs in _find_close_pairs(batch, max_distance):
            forest = np.hstack([forest, pairs])
            if forest.shape[1] > _PAIRS_PER_CHUNK:
                forest = spanning_forest(forest)
                if forest.shape[1] > _PAIRS_PER_CHUNK // 2:
                    yield forest
                    forest = forest[:, :0]
    yield spanning_forest(forest)


def _find_close_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Compare each probe row with its tile's build rows, which are sorted first in the tile."""
    fingerprints = tiles["fingerprint"].to_numpy()
    is_probe = tiles["visits"].to_numpy(zero_copy_only=False)
    tile_starts = group_starts(tiles, _TILE_KEYS)
    probe_indices = np.flatnonzero(is_probe)
    tile_indices = np.searchsorted(tile_starts, probe_indices, side="right") - 1
    build_counts = np.add.reduceat(~is_probe, tile_starts, dtype=np.int64)[tile_indices]
    for chunk in chunk_by_weight(build_counts, _PAIRS_PER_CHUNK):
        probe_side = np.repeat(fingerprints[probe_indices[chunk]], build_counts[chunk])
        build_side = fingerprints[
            concat_ranges(tile_starts[tile_indices[chunk]], build_counts[chunk])
        ]
        distance = np.bitwise_count((probe_side ^ build_side).view(np.uint64))
        is_match = (distance > 0) & (distance <= max_distance)
        yield np.stack([probe_side[is_match], build_side[is_match]])


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each component's minimum to each other member."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[root[non_roots]], nodes[non_roots]])
