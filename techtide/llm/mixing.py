"""Mix corpus sources to target weights by upsampling or downsampling whole documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
)

from techtide.functions.columns import zero_if_null
from techtide.llm.batches import text_udf
from techtide.llm.documents import attach_documents, row_key, utf8
from techtide.llm.pivotal_rounding import round_pivotally
from techtide.llm.steps import checkpoint_step
from techtide.operators.joins import skew_aware_join
from techtide.operators.ordering import with_global_row_number


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, repeating ``cycle`` in code point order, nulls last."""
    sources = (
        documents.select("source").distinct().withColumn("unnamed", isnull("source"))
    )
    ranked_desc = with_global_row_number(sources, ["unnamed", "source"])
    position = ((ranked_desc.count() - col("place")) % len(cycle)).cast("int")
    return ranked_desc.select("source", lit(list(cycle))[position].alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for its ``source`` to reach its target size.

    Sizes are word counts. A budget of ``share`` times the total word count is allocated to sources
    by ``weight``. Each source is capped at ``max_copies`` times its own size, and the excess is
    redistributed. All documents in a source have the same sampling rate, and the source deviates
    from its target by at most half a document. Returns one row per input row: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` (words sampled), ``copies`` and ``source``. The plan is
    deterministic for a given ``seed``.

    Null is treated as a regular source. Sources without a positive weight are not sampled, nor are
    null or empty texts, which have size 0. Duplicate rows are all counted and split their copies
    evenly. Ids may be null or non-unique. Other columns are ignored. Empty input produces empty
    output.
    """
    copy_counts = _compute_copy_counts(documents, weights, share, max_copies, seed)
    exploded = copy_counts.withColumn("nth", explode(sequence(lit(0), col("rows") - 1)))
    copies = expr("(copies + nth) div rows")
    return exploded.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "row.origin.source",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample documents using the copy counts of :func:`plan_mix`, preserving all columns."""
    sampled = _compute_copy_counts(documents, weights, share, max_copies, seed).where(
        "copies > 0"
    )
    return (
        attach_documents(
            sampled.select("row", "copies"), documents, _row_key_with_source()
        )
        .select("document", explode(sequence(lit(1), "copies")))
        .select("document.*")
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _row_key_with_source() -> Column:
    return row_key().withField("origin", _source_key())


def _compute_copy_counts(
    documents: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return the number of input ``rows`` and total output ``copies`` per distinct ``row`` key."""
    count_words = text_udf(
        documents.sparkSession, lambda ts: [len(t.split()) for t in ts], "long"
    )
    distinct_docs = checkpoint_step(
        documents.select(
            _row_key_with_source().alias("row"), count_words(utf8()).alias("size")
        )
        .groupBy("row", "size")
        .agg(count("*").alias("rows"))
        .withColumn("origin", col("row.origin"))
    )
    sources = _with_targets(
        _compute_source_stats(distinct_docs, weights), share, max_copies
    )
    expected_copies = when(col("size") > 0, col("rows") * col("rate")).otherwise(0.0)
    items = skew_aware_join(distinct_docs, sources, "origin").select(
        "group",
        "members",
        struct("row", "rows", floor(expected_copies).alias("whole")).alias("item"),
        "size",
        (expected_copies - floor(expected_copies)).alias("fraction"),
    )
    rounded = round_pivotally(
        items, sources.agg(zero_if_null(F.max("members"))).first()[0], seed
    )
    copies = col("item.whole") + col("fraction").cast("long")
    return skew_aware_join(rounded, sources, "group").select(
        "item.row", "item.rows", "size", "source_size", "target", copies.alias("copies")
    )


def _compute_source_stats(distinct_docs: DataFrame, weights: DataFrame) -> DataFrame:
    max_weights = weights.groupBy(_source_key().alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    return checkpoint_step(
        distinct_docs.groupBy("origin")
        .agg(
            F.sum(expr("size * rows")).alias("source_size"), count("*").alias("members")
        )
        .join(max_weights, "origin", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .withColumn("group", monotonically_increasing_id())
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` and ``rate`` by water-filling, redistributing excess from capped sources."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_copies * size <= words_per_weight * weight
        budget, uncapped_weight, n_capped = sources.agg(
            share * F.sum(size)
            - max_copies * zero_if_null(F.sum(when(is_capped, size))),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped == prev_n_capped:
            break
        words_per_weight = max(words_per_weight, budget / uncapped_weight)
        prev_n_capped = n_capped
    target = least(words_per_weight * weight, max_copies * size)
    return sources.withColumns({"target": target, "rate": try_divide(target, size)})
