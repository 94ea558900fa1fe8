"""Top-N and row numbering operators that avoid sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    lag,
    lead,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from techtide.sources.scratch import materialize

# The lag window is partitioned into blocks of 2 ** 16 consecutive sequence numbers.
_BLOCK_BITS = 16


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in ascending ``order_by`` order.

    Spark also applies the rank limit before the shuffle, so each key shuffles at most one row per
    input partition, however many duplicates it has.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .where(col("_position") == 1)
        .drop("_position")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int
) -> DataFrame:
    """Return each group's top ``size`` rows in descending order, with a 1-based rank in ``place``.

    As in :func:`first_per_key`, each partition keeps only its local top rows before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return df.withColumn("place", F.row_number().over(window)).where(
        col("place") <= size
    )


def top_rows(
    df: DataFrame, order_by: Sequence[str], size: int, *, ascending: bool = False
) -> DataFrame:
    """Return the top ``size`` rows (bottom if ``ascending``), with a 1-based rank in ``place``."""
    other_cols = [column for column in df.columns if column not in order_by]
    sorted_rows = sort_array(
        collect_list(struct(*order_by, *other_cols)), asc=ascending
    )
    return (
        df.orderBy(*order_by, ascending=ascending)
        .limit(size)
        .agg(sorted_rows.alias("ranking"))
        .select(posexplode("ranking").alias("index", "entry"))
        .select(
            (col("index") + 1).alias("place"), *(f"entry.{name}" for name in df.columns)
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Add a 1-based global row number in descending order as ``place``, for inputs of any size.

    Rows are range-partitioned and numbered within each partition; only the partition sizes go
    through a single task. The result reads a table materialized in ``folder``, or in scratch
    storage by default.
    """
    sort_cols = [desc(column) for column in order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        folder,
    )
    preceding_count = F.sum("_size").over(Window.orderBy("_slice")) - col("_size")
    offsets = (
        partitioned.groupBy("_slice")
        .agg(count("*").alias("_size"), F.min("_id").alias("_first_id"))
        .select("_slice", (preceding_count - col("_first_id") + 1).alias("_shift"))
    )
    row_number = (col("_id") + col("_shift")).alias("place")
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    return partitioned.join(broadcast(offsets), "_slice").select(
        *df.columns, row_number
    )


def with_previous_row(df: DataFrame, order_col: str) -> DataFrame:
    """Add the preceding row as a ``previous`` struct, which is null for the first row.

    ``order_col`` must hold unique integers. Blocks of values are sorted independently, and each
    gets a copy of the previous block's last row so that the lag works across block boundaries.
    """
    row = struct(*df.columns)
    blocks = materialize(df).withColumn("_block", shiftright(order_col, _BLOCK_BITS))
    boundary_rows = (
        blocks.groupBy("_block")
        .agg(max_by(row, order_col).alias("last"))
        .select("last.*", lead("_block").over(Window.orderBy("_block")).alias("_block"))
    )
    return (
        blocks.unionByName(boundary_rows)
        .withColumn(
            "previous", lag(row).over(Window.partitionBy("_block").orderBy(order_col))
        )
        .where(col("_block") == shiftright(order_col, _BLOCK_BITS))
        .drop("_block")
    )
