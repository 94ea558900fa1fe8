"""Helpers for running NumPy code over Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from techtide.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Texts are passed to NumPy in chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 256


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight, excluding the first item, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def chunk_texts(texts: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column into bounded-size slices. An oversized text is never split."""
    return chunk_by_weight(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, limit)


def text_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps lists of values to a list of results.

    The first column must contain the texts as non-null bytes.
    """
    ship_package(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            pa.array(
                func(*(column[chunk].to_pylist() for column in columns)), arrow_type
            )
            for chunk in chunk_texts(columns[0], chunk_bytes)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return arrow_udf(apply_in_chunks, data_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Map each partition with a generator that yields the columns of ``schema``, in order."""
    ship_package(df.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = map(pa.array, columns, arrow_schema.types)
            yield pa.record_batch(list(arrays), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group in a batch sorted by integer ``keys``."""
    return np.flatnonzero(change_mask(*(batch[key].to_numpy() for key in keys)))


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch rows sorted by ``keys`` so no group spans batches. Assumes bounded group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_group_start = group_starts(rows, keys)[-1]
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
