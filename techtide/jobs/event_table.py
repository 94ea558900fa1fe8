"""A persistent event table, keyed by event id, that supports upserts from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

from techtide.operators.duplicates import earliest_copies, deduplicate_messages
from techtide.schemas import EVENT
from techtide.sources.scratch import materialize, temporary_folder
from techtide.sources.table_group import TableGroup

_SCHEMAS = {
    "events": f"{EVENT}, origin STRING",
    "copies": "event_id STRING, topic_copies BIGINT",
    "offsets": "msg_partition BIGINT, block BIGINT, bits BIGINT",
}

# Offsets are stored as a bitmap, one bit per offset, in blocks of 2 ** 6.
_BLOCK_KEYS = ["msg_partition", "block"]
_BLOCK_BITS = 6


class EventTable:
    """Deduplicated events, stored in one directory with the offsets of all merged messages.

    Event fields are immutable and occurrence counts are stored separately, so a merge reads only
    the stored ids and never rewrites event text.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = TableGroup(spark, path, _SCHEMAS)

    def start_from(self, events: DataFrame) -> None:
        """Seed a new table with the earliest record per id. No-op if the table already exists."""
        txn = self._tables.begin()
        if txn.version == 0:
            txn.replace(
                "events", earliest_copies(events).withColumn("origin", lit("stored"))
            )
            txn.commit()

    def merge(self, messages: DataFrame) -> None:
        """Insert the first message for each new id and increment occurrence counts for all ids.

        Offsets are committed atomically with the rows, and later merges skip only those exact
        offsets. Batches can therefore be replayed, overlap or arrive out of order.
        """
        txn = self._tables.begin()
        indexed_messages = messages.withColumns(
            {
                "block": shiftright("msg_offset", _BLOCK_BITS),
                "bit": expr(f"shiftleft(1L, int(msg_offset & {2**_BLOCK_BITS - 1}))"),
            }
        )
        # Materialize the offsets first, because a live topic can grow between reads.
        offsets = txn.append(
            "offsets", _unmerged_offsets(indexed_messages, txn.read("offsets"))
        )
        if offsets is None:
            return
        with temporary_folder(self._tables.spark, "merge") as temp_dir:
            unmerged = indexed_messages.join(offsets, _BLOCK_KEYS).where(
                "bit & bits != 0"
            )
            incoming_events = materialize(deduplicate_messages(unmerged), temp_dir)
            new_events = incoming_events.join(txn.read("events"), "event_id", "anti")
            txn.append("copies", incoming_events)
            txn.append("events", new_events.withColumn("origin", lit("inserted")))
        txn.commit()

    def read(self) -> DataFrame:
        """Return all events with their ``origin`` and total ``topic_copies`` count."""
        snapshot = self._tables.snapshot()
        total = F.sum("topic_copies").alias("topic_copies")
        counts = snapshot.read("copies").groupBy("event_id").agg(total)
        return (
            snapshot.read("events")
            .join(counts, "event_id", "left")
            .fillna({"topic_copies": 0})
        )


def _unmerged_offsets(messages: DataFrame, merged_offsets: DataFrame) -> DataFrame:
    all_offsets = messages.select(*_BLOCK_KEYS, "bit").unionByName(
        merged_offsets, allowMissingColumns=True
    )
    unmerged_bits = expr("bit_or(bit) & ~coalesce(bit_or(bits), 0)").alias("bits")
    return all_offsets.groupBy(_BLOCK_KEYS).agg(unmerged_bits).where("bits != 0")
