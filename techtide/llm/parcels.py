"""Shuffle large numbers of small records as binary blocks to avoid Spark's per-row overhead.

Each map task hash-partitions its records into buckets and emits one block per bucket for each chunk
of records. A reduce task holds only a few buckets in memory at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from techtide.llm.batches import Batches, change_mask, align_batches_to_groups
from techtide.llm.words import hash_pair

SHUFFLE_BLOCK_SCHEMA = "bucket long, records binary"

BUCKET_RECORDS = 1 << 17
_RECORDS_PER_CHUNK = 1 << 19


def bucket_count(n_records: int) -> int:
    """Return the number of buckets needed to average fewer than ``BUCKET_RECORDS`` records each."""
    return n_records // BUCKET_RECORDS + 1


def pack_records(
    keyed_records: Iterable[tuple[np.ndarray, np.ndarray]], n_buckets: int
) -> Iterator[tuple]:
    """Pack arrays of integer keys and their records into ``SHUFFLE_BLOCK_SCHEMA`` columns."""
    buffered, count = [], 0
    for keys, records in keyed_records:
        hashes = hash_pair(keys.view(np.uint64), np.uint64(0))
        buffered.append(((hashes % n_buckets).view(np.int64), records))
        count += len(keys)
        if count >= _RECORDS_PER_CHUNK:
            yield _build_shuffle_blocks(buffered)
            buffered, count = [], 0
    if count:
        yield _build_shuffle_blocks(buffered)


def _build_shuffle_blocks(
    buffered: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, pa.Array]:
    bucket_ids, records = map(np.concatenate, zip(*buffered, strict=True))
    order = np.argsort(bucket_ids)
    starts = np.flatnonzero(change_mask(bucket_ids[order]))
    offsets = (np.append(starts, len(order)) * records[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order, axis=0))]
    return bucket_ids[order[starts]], pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    )


def shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
    """Repartition and sort by bucket so that each bucket's blocks are contiguous."""
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def unpack_records(batches: Batches, fields: int) -> Iterator[np.ndarray]:
    """Decode shuffled blocks and yield complete buckets as one int64 array per field."""
    for batch in align_batches_to_groups(batches, ["bucket"]):
        payload = b"".join(batch["records"].to_numpy(zero_copy_only=False))
        yield np.frombuffer(payload, np.int64).reshape(-1, fields).T
