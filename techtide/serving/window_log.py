"""A changelog of running window counts, with closed windows compacted into a base table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from techtide.functions.times import to_micros
from techtide.operators.windows import WINDOW_BOUNDS, BY_KEYWORD, counts_schema
from techtide.sources.table_group import TableGroup

_SCHEMA = f"{counts_schema(BY_KEYWORD)}, last_time TIMESTAMP, batch_id BIGINT, versions BIGINT"


class WindowLog:
    """Stores counts per window and keyword in ``log`` and ``base`` tables under one directory.

    A row is appended to the log whenever a batch updates a count, and the latest version is the
    current value. Closed windows are immutable, so the base table keeps only their final rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tables = TableGroup(spark, path, {"log": _SCHEMA, "base": _SCHEMA})

    def append(self, counts: DataFrame) -> None:
        """Append running counts to the log. ``counts`` must include a ``batch_id`` column."""
        txn = self.tables.begin()
        txn.append("log", counts.withColumn("versions", lit(1).cast("long")))
        txn.commit()

    def current(self) -> DataFrame:
        """Return the current counts for every window; ``is_closed`` marks base table rows."""
        snapshot = self.tables.snapshot()
        closed_df = snapshot.read("base").withColumn("is_closed", lit(True))
        open_df = _latest_versions(snapshot.read("log"))
        return closed_df.unionByName(open_df.withColumn("is_closed", lit(False)))

    def compact(self, lateness: timedelta) -> None:
        """Move windows that ended at least ``lateness`` before the latest mention to ``base``."""
        txn = self.tables.begin()
        log_df = txn.read("log")
        max_event_micros = log_df.agg(F.max(unix_micros("last_time"))).first()[0]
        if max_event_micros is None:
            return
        is_closed = unix_micros("window_end") <= max_event_micros - to_micros(lateness)
        if txn.append("base", _latest_versions(log_df.where(is_closed))) is not None:
            txn.replace("log", log_df.where(~is_closed))
            txn.commit()


def _latest_versions(log_df: DataFrame) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name) for name in ("event_count", "last_time", "batch_id")
    )
    return log_df.groupBy(*WINDOW_BOUNDS, *BY_KEYWORD).agg(
        *max_exprs, F.sum("versions").alias("versions")
    )
