"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from techtide.functions.columns import prevent_inlining


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key, allowing Spark to split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle and no downstream operator relies on the output partitioning. The partitioning
    is therefore hidden from the optimizer twice: on ``lookup``, which may have just been aggregated
    by the join key, and on the result. Runtime statistics from the lookup's own shuffle also let
    Spark broadcast it when it is small.
    """
    join_key = on if isinstance(on, str) else on[0]
    opaque_key = {join_key: prevent_inlining(join_key)}
    return df.join(lookup.withColumns(opaque_key), on, how).withColumns(opaque_key)


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of ``history`` whose ``keys`` occur in a materialized ``batch``.

    The first key must be a timestamp or number and is used for file skipping on ``history``. A
    small batch is broadcast, so unmatched rows are dropped without a shuffle.
    """
    range_key = col(keys[0])
    is_timestamp = dict(batch.dtypes)[keys[0]] == "timestamp"
    numeric_key, to_bound = (
        (unix_micros(range_key), timestamp_micros) if is_timestamp else (range_key, lit)
    )
    lower, upper = (
        to_bound(lit(value))
        for value in batch.agg(F.min(numeric_key), F.max(numeric_key)).first()
    )
    in_range = history.where(range_key.between(lower, upper))
    return skew_aware_join(in_range, batch.select(keys).distinct(), keys, "semi")
