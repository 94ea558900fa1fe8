"""Graph contraction. A mapping is a table of each ``node`` and the ``group`` it is merged into."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, stack

from techtide.operators.joins import skew_aware_join


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column table in both directions, as ``node`` and ``neighbour``."""
    src, dst = edges.columns
    return edges.select(stack(lit(2), src, dst, dst, src).alias("node", "neighbour"))


def relabel(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in ``columns`` with their group ids, leaving unmapped ids unchanged."""
    for column in columns:
        groups = mapping.select(col("node").alias(column), col("group").alias("_group"))
        df = skew_aware_join(df, groups, column, "left")
        df = df.withColumn(column, coalesce("_group", column)).drop("_group")
    return df


def resolve_groups(nodes: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Add the final ``group`` of each ``node`` by applying the mappings in order."""
    nodes = nodes.withColumn("group", col("node"))
    for mapping in mappings:
        nodes = relabel(nodes, mapping, "group")
    return nodes
