"""Helpers for encoding text, building row keys and joining operator results to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64
from pyspark.sql.types import NumericType, StringType

from techtide.functions.columns import empty_if_null
from techtide.operators.ordering import first_per_key


def utf8(text: Column | str = "text") -> Column:
    """Cast text to bytes, treating null as empty. ``bytes.split`` splits on ASCII whitespace."""
    return empty_if_null(text).cast("binary")


def row_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build a non-null key that is equal only for duplicate rows and sorts by id, nulls last."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).cast("long").alias(id_col),
        xxhash64(empty_if_null(content_col)).alias("content_hash"),
    )


def attach_documents(
    decisions: DataFrame, documents: DataFrame, key: Column
) -> DataFrame:
    """Join each decision to its full ``document`` struct, matching ``row`` against ``key``.

    Documents are deduplicated by key before the shuffle; a hash of their other columns breaks ties.
    """
    tiebreak_cols = [
        col("document")[field.name]
        for field in documents.schema
        if isinstance(field.dataType, NumericType | StringType) and field.name != "text"
    ]
    # Identical join key types on both sides let the join reuse the deduplication shuffle.
    join_key = key.cast(decisions.schema["row"].dataType).alias("row")
    keyed = documents.select(join_key, struct("*").alias("document"))
    keyed = keyed.withColumn("variant", xxhash64(*tiebreak_cols))
    return first_per_key(keyed, ["row"], ["variant"]).join(decisions, "row")


def select_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one document, with all its columns, for each ``row`` key flagged as ``kept``."""
    kept_keys = decisions.where("kept").select("row").distinct()
    return attach_documents(kept_keys, documents, row_key()).select("document.*")
