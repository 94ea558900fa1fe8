"""Batch jobs for collecting events and validating topic messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from techtide.operators.ingest import (
    filter_accepted_events,
    deduplicate_events,
    normalize,
    explode_page_events,
)
from techtide.operators.messages import OK, decode, encode, validate
from techtide.schemas import FEED_PAGE
from techtide.settings import EVENT_TYPES
from techtide.sources.scratch import materialize, temporary_folder
from techtide.sources.table_group import TableGroup
from techtide.sources.tables import repartition_if_small
from techtide.sources.topics import Topic


def collect_events(
    raw_events: DataFrame,
    topic: Topic,
    ids_path: str,
    event_types: Sequence[str] = EVENT_TYPES,
) -> None:
    """Publish the first accepted record for each event id that has not been published yet.

    Published ids are tracked in a table at ``ids_path``. The topic is read only to bootstrap that
    table, or to recover when the previous run failed while publishing.
    """
    spark = raw_events.sparkSession
    id_store = TableGroup(spark, ids_path, {"ids": "event_id STRING"})
    with temporary_folder(spark, "collected") as temp_dir:
        events = materialize(
            deduplicate_events(
                normalize(filter_accepted_events(raw_events, event_types))
            ),
            temp_dir,
        )
        prepare_txn = id_store.begin()
        if (
            not prepare_txn.notes.get("complete")
            and not (messages := topic.read(spark)).isEmpty()
        ):
            prepare_txn.append("ids", decode(messages).select("event_id").distinct())
        prepare_txn.commit(complete=False)

        publish_txn = id_store.begin()
        # This join order lets Spark broadcast a small batch and avoid shuffling the stored ids.
        published_ids = publish_txn.read("ids").join(events, "event_id", "semi")
        new_events = events.join(published_ids, "event_id", "anti")
        if publish_txn.append("ids", new_events) is not None:
            topic.publish(encode(new_events))
        publish_txn.commit(complete=True)


def collect_pages(
    spark: SparkSession, pages_path: str, topic: Topic, ids_path: str
) -> None:
    """Publish new events from landed feed pages, skipping failed and malformed pages."""
    pages = spark.read.schema(FEED_PAGE).parquet(pages_path)
    collect_events(explode_page_events(repartition_if_small(pages)), topic, ids_path)


def validate_and_route_messages(messages: DataFrame, path: str) -> DataFrame:
    """Decode and route messages to two new tables in a single pass, and return all rows.

    Valid events go to ``path/table=events``. Messages that the streaming job would silently drop
    go to ``path/table=quarantine``, with their raw bytes and the rejection reason in ``status``.
    """
    is_rejected = col("status") != OK
    validated = validate(messages).withColumns(
        {
            "table": when(is_rejected, "quarantine").otherwise("events"),
            "msg_key": when(is_rejected, col("msg_key")),
            "msg_value": when(is_rejected, col("msg_value")),
        }
    )
    validated.write.partitionBy("table").parquet(path)
    return messages.sparkSession.read.schema(validated.schema).parquet(path)
