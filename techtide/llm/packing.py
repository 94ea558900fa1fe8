"""Pack document pieces into training sequences using best-fit decreasing bin packing.

Pieces are hash-partitioned into shards, so each shard has a similar length distribution and wastes
at most about one sequence beyond the algorithm's own waste. Spark sorts each shard by length, and
a segment tree then finds the sequence with the least remaining capacity that fits each piece.
"""

import math
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from techtide.llm.batches import Batches, map_batches
from techtide.llm.steps import checkpoint_step

# A sequence id is the shard number followed by this many bits for the index within the shard.
_SEQUENCE_BITS = 32


class BestFitPacker:
    """Best-fit bin packer backed by a segment tree with one leaf per remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        # For each node, whether any sequence's remaining capacity falls in its range.
        self._occupied = [False] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence index and offset."""
        remaining = self._least_room(length)
        if remaining is None:
            sequence, remaining = self._opened, self._capacity
            self._opened += 1
        else:
            sequence = self._by_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._by_room[remaining - length].append(sequence)
            self._refresh(remaining - length)
        return sequence, self._capacity - remaining

    def _least_room(self, length: int) -> int | None:
        occupied = self._occupied
        node = self._leaves + length
        while not occupied[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if occupied[2 * node] else 2 * node + 1
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        occupied = self._occupied
        node = self._leaves + remaining
        value = bool(self._by_room[remaining])
        while node and occupied[node] != value:
            occupied[node] = value
            value = value or occupied[node ^ 1]
            node = node >> 1


def pack_pieces(
    pieces: DataFrame, capacity: int, *, shard_pieces: int = 50_000
) -> DataFrame:
    """Add each piece's ``sequence_id`` and contiguous ``offset``, preserving all other columns.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; a null or
    out-of-range length raises ``ValueError``. Duplicate rows and rows with a null id are all
    packed. Length ties are broken by id, so packing is deterministic for the same stored input.
    Empty input produces empty output. ``shard_pieces`` is the average number of pieces per shard.
    """
    payload = pieces.drop("sequence_id", "offset")
    # Hashing the checkpointed row position spreads even identical rows across all shards.
    checkpointed = checkpoint_step(
        payload.select(
            struct("*").alias("item"), monotonically_increasing_id().alias("place")
        )
    )
    length = col("item.length")
    total, n_valid = checkpointed.agg(
        count("*"), count_if(length.between(1, capacity))
    ).first()
    if n_valid < total:
        raise ValueError(
            f"{total - n_valid} pieces have no length from 1 to {capacity}."
        )
    shard = pmod(xxhash64("place"), lit(max(1, math.ceil(total / shard_pieces))))
    ordered = (
        checkpointed.select("item", shard.alias("shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", length.desc(), "item.doc_id", "item.piece")
    )
    schema = (
        f"{checkpointed.select('item').schema.toDDL()}, sequence_id long, offset long"
    )
    packed = map_batches(ordered, partial(_pack_shards, capacity=capacity), schema)
    return packed.select("item.*", "sequence_id", "offset")


def _pack_shards(batches: Batches, *, capacity: int) -> Iterator[tuple]:
    current_shard, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        lengths = batch["item"].field("length").to_pylist()
        for shard, length in zip(batch["shard"].to_pylist(), lengths, strict=True):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity)
            sequence, offset = packer.place(length)
            sequence_ids.append(shard << _SEQUENCE_BITS | sequence)
            offsets.append(offset)
        yield batch["item"], sequence_ids, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids`` and each piece's doc id and offset."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
