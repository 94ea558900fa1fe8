"""Stratified sampling for bounded-size training sets that preserve rare labels."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_arrays,
    sort_array,
    xxhash64,
)

from techtide.llm.steps import checkpoint_step
from techtide.operators.ordering import first_per_key
from techtide.sources.scratch import temporary_folder


def stratified_sample(
    df: DataFrame, key: str, sample_size: int
) -> tuple[DataFrame, dict]:
    """Sample up to ``sample_size`` rows with distinct ``key`` values, split evenly across labels.

    Every ``label`` gets at least one row. Selection depends only on key hashes, so it is
    independent of partitioning. Also returns the number of distinct keys per label.
    """
    hashed = df.where(isnotnull("label")).withColumn(
        "draw", xxhash64(lit("sample"), key)
    )
    with temporary_folder(df.sparkSession, "sample") as scratch_dir:
        key_hashes = checkpoint_step(
            hashed.select("label", "draw").distinct(), scratch_dir
        )
        label_counts = dict(sorted(key_hashes.groupBy("label").count().collect()))
        if not label_counts:
            return df.limit(0), label_counts
        quota = max(1, sample_size // len(label_counts))
        # Pre-filter each label's hashes to roughly its quota, plus a generous safety margin.
        target_count = quota + 6 * math.sqrt(quota) + 20
        fraction = _lookup_by_label(
            {label: target_count / count for label, count in label_counts.items()}
        )
        lowest_hashes = F.slice(sort_array(collect_list("draw")), 1, quota)
        candidates = key_hashes.where(col("draw") / 2.0**64 + 0.5 <= fraction)
        thresholds = dict(
            candidates.groupBy("label").agg(array_max(lowest_hashes)).collect()
        )
    sampled = hashed.where(col("draw") <= _lookup_by_label(thresholds))
    return (
        first_per_key(sampled, ["label", "draw"], [key]).select(*df.columns),
        label_counts,
    )


def _lookup_by_label(mapping: dict) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col("label")
    ]
