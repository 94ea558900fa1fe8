"""State store configuration and stateful aggregation helpers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from techtide.functions.columns import ColumnOrName

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, so state can exceed memory.

    Existing session settings take precedence, and the configuration is restored on exit.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def track_groups(
    stream: DataFrame, keys: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` (update mode), flagging groups first seen in this batch as ``is_new``.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so heavily
    duplicated keys are cheap, and it can choose among duplicates deterministically.
    ``current_timestamp()`` identifies the batch because it is fixed for a batch and its replays.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *aggregates)
    )
