"""Exact top-k inner product search using a vector-approximation file (VA-file).

Each *page* stores a group of vectors both at full precision and quantized to one cell index per
dimension. The cells bound each distance, defined as the negative inner product. A search scans only
the cells, then reads exact vectors in ascending order of their lower bound on distance, stopping
when the next bound cannot improve on the kth result (Weber, Schek and Blott, 1998).

Pages are never shuffled. Queries are broadcast in blocks of bounded size, and each task returns
only its local top-k results.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from techtide.llm.batches import Batches, map_batches, chunk_by_weight, concat_ranges
from techtide.llm.steps import checkpoint_step
from techtide.operators.ordering import first_per_key
from techtide.sources.scratch import scratch_folder, temporary_folder

# Vector components per page (2 MB) and, on average, per query block (16 MB).
PAGE_COMPONENTS = 1 << 18
BLOCK_COMPONENTS = 1 << 21
_BOUNDS_PER_CHUNK = 1 << 18
_LONG_LIMIT = np.iinfo(np.int64).max


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    cell_bits: int = 6,
    exclude_own: bool = True,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a one-based
    ``rank``, ``vec_id`` and ``score``, breaking ties by the smaller id. If both embeddings have
    integer types, scores are exact longs that saturate on overflow; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. With
    ``exclude_own``, a query never matches its own id. Other columns are ignored, and empty input
    produces an empty result.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be at least 1, and cell_bits from 1 to 8.")
    spark = vectors.sparkSession
    input_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in input_types) else "double"
    )
    results_path = scratch_folder(spark, "neighbours")
    with temporary_folder(spark, "vectors") as folder:
        build = partial(_build_pages, cell_bits=cell_bits)
        schema = "ids binary, marks binary, cells binary, exact binary"
        pages = checkpoint_step(
            map_batches(_clean_vectors(vectors, dtype), build, schema), folder
        )
        for block in _iter_query_blocks(_clean_vectors(queries, dtype), folder):
            broadcast_block = spark.sparkContext.broadcast(_as_matrix(block))
            search = partial(
                _search_pages, block=broadcast_block, k=k, exclude_own=exclude_own
            )
            candidates = map_batches(
                pages, search, f"query_id long, vec_id long, score {dtype}"
            )
            result_schema = checkpoint_step(
                _merge_top_k(candidates, k), results_path
            ).schema
            broadcast_block.destroy()
    return spark.read.schema(result_schema).parquet(
        results_path, recursiveFileLookup=True
    )


def _clean_vectors(df: DataFrame, dtype: str) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{dtype}>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return first_per_key(
        typed.where(isnotnull("vec_id") & is_finite), ["vec_id"], ["embedding"]
    )


def _iter_query_blocks(queries: DataFrame, folder: str) -> Iterator[pa.Table]:
    count, max_dim = queries.agg(F.count("*"), F.max(size("embedding"))).first()
    n_blocks = max(1, math.ceil(count * (max_dim or 1) / BLOCK_COMPONENTS))
    bucketed = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
    stored = checkpoint_step(
        bucketed.repartition("block").sortWithinPartitions("block"), folder
    )
    return (stored.where(col("block") == block).toArrow() for block in range(n_blocks))


def _as_matrix(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    values = pc.list_flatten(batch["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = values
    return batch["vec_id"].to_numpy(), matrix


def _build_pages(batches: Batches, *, cell_bits: int) -> Iterator[list]:
    """Build pages, quantizing each dimension into equal-frequency cells at its quantiles."""
    for batch in batches:
        sizes = pc.list_value_length(batch["embedding"]).to_numpy()
        for chunk in chunk_by_weight(sizes, PAGE_COMPONENTS):
            ids, exact = _as_matrix(batch[chunk])
            values = exact.astype(float)
            edges = np.quantile(
                values, np.linspace(0, 1, 2**cell_bits + 1), 0, method="nearest"
            )
            cells = np.column_stack(list(map(np.searchsorted, edges[1:-1].T, values.T)))
            yield [
                [array.tobytes()]
                for array in (ids, edges, cells.astype(np.uint8), exact)
            ]


class Page:
    """One page of the vector-approximation file."""

    def __init__(
        self, dtype: np.dtype, ids: bytes, marks: bytes, cells: bytes, exact: bytes
    ):
        self.ids = np.frombuffer(ids, np.int64)
        self._exact = np.frombuffer(exact, dtype).reshape(len(self.ids), -1)
        cell_idx = np.frombuffer(cells, np.uint8).reshape(self._exact.shape)
        edges = np.frombuffer(marks).reshape(-1, cell_idx.shape[1])
        low, high = (
            np.take_along_axis(side, cell_idx, 0) for side in (edges[:-1], edges[1:])
        )
        self._centre = (low + high) / 2
        # Pad the radius well beyond floating-point rounding error so the bounds always hold.
        self._radius = (high - low) / 2 + 1e-9 * (np.abs(low) + np.abs(high))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the score of each query-vector pair."""
        dims = np.s_[:, : min(queries.shape[1], self._exact.shape[1])]
        values = queries[dims].astype(float)
        estimate = values @ self._centre[dims].T
        margin = np.abs(values) @ self._radius[dims].T
        limit = float(_LONG_LIMIT) if queries.dtype.kind == "i" else math.inf
        return np.clip(estimate - margin, -limit, limit), np.clip(
            estimate + margin, -limit, limit
        )

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact scores for the vectors at the given row indices."""
        vectors = self._exact[rows, : len(query)]
        query = query[: vectors.shape[1]]
        magnitude_bound = np.abs(vectors, dtype=float) @ np.abs(query, dtype=float)
        if query.dtype.kind == "f" or magnitude_bound.max() < _LONG_LIMIT / 2:
            return (vectors * query).sum(axis=1)
        unclipped = vectors.astype(object) @ query.astype(object)
        return np.clip(unclipped, -_LONG_LIMIT, _LONG_LIMIT).astype(np.int64)


class _TopK:
    """Running top-``k`` results for one query across the pages scanned so far."""

    def __init__(self, query: np.ndarray, k: int):
        self._query, self._k = query, k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, query.dtype)

    def _bar(self) -> float:
        return self.scores[-1] if len(self.scores) == self._k else -math.inf

    def visit(
        self, page: Page, lower: np.ndarray, upper: np.ndarray, eligible: np.ndarray
    ) -> None:
        rows = np.flatnonzero(eligible & (upper >= self._bar()))
        if len(rows) > self._k:
            rows = rows[upper[rows] >= np.partition(lower[rows], -self._k)[-self._k]]
        rows = rows[np.argsort(-upper[rows])]
        step = self._k
        while len(rows) and upper[rows[0]] >= self._bar():
            ids = np.append(self.ids, page.ids[rows[:step]])
            scores = np.append(self.scores, page.scores(self._query, rows[:step]))
            top = np.lexsort((ids, -scores))[: self._k]
            self.ids, self.scores, rows, step = (
                ids[top],
                scores[top],
                rows[step:],
                2 * step,
            )


def _search_pages(
    batches: Batches, *, block: Broadcast, k: int, exclude_own: bool
) -> Iterator[tuple]:
    query_ids, queries = block.value
    results = [_TopK(query, k) for query in queries]
    for page_row in (row for batch in batches for row in batch.to_struct_array()):
        page = Page(queries.dtype, **page_row.as_py())
        for chunk in chunk_by_weight(
            np.full(len(queries), len(page.ids)), _BOUNDS_PER_CHUNK
        ):
            eligible = (query_ids[chunk, None] != page.ids) | (not exclude_own)
            lower, upper = page.bounds(queries[chunk])
            for top_k, *bounds in zip(
                results[chunk], lower, upper, eligible, strict=True
            ):
                top_k.visit(page, *bounds)
    if results:
        yield (
            np.repeat(query_ids, [len(top_k.ids) for top_k in results]),
            np.concatenate([top_k.ids for top_k in results]),
            np.concatenate([top_k.scores for top_k in results]),
        )


def _merge_top_k(df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
