"""Randomly round fractions to 0 or 1 while preserving their weighted sum.

Each step pairs two fractional items and transfers mass between them until one is 0 or 1. The
direction is sampled so that both keep their expected value (the pivotal method; Deville and Tillé,
1998). Each node of the reduction tree rounds all but one item and passes that residual upward.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, floor, lit, pmod, xxhash64

from techtide.llm.batches import (
    Batches,
    change_mask,
    map_batches,
    align_batches_to_groups,
)
from techtide.llm.steps import checkpoint_step

# Average number of items or residuals per node of the reduction tree.
FAN_IN = 1024

_NODE_KEYS = ["group", "node"]


def round_pivotally(items: DataFrame, max_group_size: int, seed: int) -> DataFrame:
    """Round each ``fraction`` to 0 or 1, preserving the ``size``-weighted sum in each ``group``.

    ``items`` must also have a unique ``item`` and its group's row count in ``members``. Sizes must
    be positive unless the fraction is 0. A group's final residual is rounded to the nearest
    integer, so the sum changes by at most half of one item's size. Random draws are hashes of the
    item and ``seed``, so results are reproducible.
    """
    leaf = pmod(xxhash64(lit(seed), "item"), ceil(col("members") / FAN_IN))
    pending = items.select("group", leaf.alias("node"), "item", "size", "fraction")
    schema = pending.schema.toDDL()
    rounded_dfs = []
    level = 0
    is_fractional = (col("fraction") > 0) & (col("fraction") < 1)
    while FAN_IN**level < max_group_size:
        draw = xxhash64(lit(seed), lit(level), "item") / 2.0**64 + 0.5
        ordered = (
            pending.repartition(*_NODE_KEYS).withColumn("draw", draw)
            # Pair large items first so that the residual tends to be a small item.
            .sortWithinPartitions(*_NODE_KEYS, desc("size"), "item")
        )
        result = checkpoint_step(map_batches(ordered, _round_nodes, schema))
        rounded_dfs.append(result.where(~is_fractional))
        pending = result.where(is_fractional).withColumn(
            "node", floor(col("node") / FAN_IN)
        )
        level += 1
    rounded_dfs.append(pending.withColumn("fraction", F.round("fraction")))
    return reduce(DataFrame.unionByName, rounded_dfs).drop("node")


def pivotal_step(
    first: float, first_size: int, second: float, second_size: int, draw: float
) -> tuple[float, float]:
    """Transfer mass between two fractions until one is 0 or 1, given a ``draw`` in [0, 1]."""
    mass = first * first_size + second * second_size
    upper = min(mass, first_size)
    lower = max(mass - second_size, 0)
    if draw * (upper - lower) < first * first_size - lower:
        return upper / first_size, min((mass - upper) / second_size, 1)
    return min(lower / first_size, 1), min(mass, second_size) / second_size


def _round_nodes(batches: Batches) -> Iterator[tuple]:
    for batch in align_batches_to_groups(batches, _NODE_KEYS):
        node_starts = change_mask(
            *(batch[key].to_numpy() for key in _NODE_KEYS)
        ).tolist()
        sizes, fractions, draws = (
            batch[name].to_pylist() for name in ("size", "fraction", "draw")
        )
        pivot = None
        for index, is_node_start in enumerate(node_starts):
            if is_node_start or not 0 < fractions[pivot] < 1:
                pivot = index
            elif 0 < fractions[index] < 1:
                fractions[pivot], fractions[index] = pivotal_step(
                    fractions[pivot],
                    sizes[pivot],
                    fractions[index],
                    sizes[index],
                    draws[index],
                )
                pivot = pivot if 0 < fractions[pivot] < 1 else index
        yield *batch.select([*_NODE_KEYS, "item", "size"]).columns, np.array(
            fractions, float
        )
