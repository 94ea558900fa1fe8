"""Feeding stored tables to stream jobs, for backfills and recovery drills."""

from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from techtide.functions.times import period_number
from techtide.settings import DAY
from techtide.sources.folders import Folder
from techtide.sources.scratch import scratch_folder, temporary_folder
from techtide.sources.tables import (
    is_underpartitioned,
    read_table,
    repartition_if_small,
    stream_parquet,
    stream_table,
)
from techtide.streaming.job import CommittingJob, StreamJob

# The trigger of a replay, which has no reason to wait for more input.
NO_PAUSE = timedelta(0)


def stream_backlog(
    spark: SparkSession, data_dir: str, name: str, batches: int = 1
) -> DataFrame:
    """A table as a stream that is worked off in about ``batches`` batches, in no special order.

    The table is read where it lies, unless it has too few files to be divided.
    """
    table = read_table(spark, data_dir, name)
    files = len(table.inputFiles())
    cores = spark.sparkContext.defaultParallelism
    if files >= batches:
        stream = stream_table(spark, data_dir, name, ceil(files / batches))
        return stream.repartition(cores) if is_underpartitioned(table) else stream
    folder = scratch_folder(spark, name)
    rows_per_file = ceil(table.count() / (batches * cores))
    repartition_if_small(table).write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(folder)
    files = len(spark.read.schema(table.schema).parquet(folder).inputFiles())
    return stream_parquet(spark, folder, table.schema, ceil(files / batches))


def split(table: DataFrame, goes_first: Column) -> list[DataFrame]:
    """Two deliveries: the rows for which ``goes_first`` is true, and all others."""
    first = coalesce(goes_first, lit(False))
    return [table.where(first), table.where(~first)]


def split_by_time(table: DataFrame, time: str) -> list[DataFrame]:
    """The earlier and the later half of a table. Rows of one instant stay together."""
    instant = unix_micros(time)
    median = table.agg(percentile_approx(instant, 0.5, 100)).first()[0]
    return split(table, instant <= lit(median))


def replay_deliveries(
    job: StreamJob,
    deliveries: Iterable[DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream,
) -> None:
    """Hand the deliveries to a new job in turn. It stops after each and restarts for the next.

    ``prepare`` turns the stream of delivered rows into the job's input.
    """
    with temporary_folder(job.spark, "inbox") as inbox:
        for delivery in deliveries:
            repartition_if_small(delivery).write.mode("append").parquet(inbox)
            job.catch_up(
                prepare(stream_parquet(delivery.sparkSession, inbox, delivery.schema))
            )


def replay_daily_batches(
    job: StreamJob, messages: DataFrame, trigger: timedelta = NO_PAUSE
) -> Iterator[int]:
    """Stream messages through a new job, one batch per UTC day of ``appended_at``, in order.

    Yields each day, counted from 1970, once the job has worked it off.
    """
    with temporary_folder(job.spark, "days") as path:
        staged, inbox = (
            Folder(job.spark, f"{path}/{name}") for name in ("staged", "inbox")
        )
        by_day = messages.withColumn("day", period_number("appended_at", DAY))
        by_day.write.partitionBy("day").parquet(staged.path)
        days = [
            int(name.removeprefix("day=")) for name in staged.names() if "day=" in name
        ]
        inbox.create()
        reader = job.spark.readStream.schema(messages.schema).option(
            "recursiveFileLookup", True
        )
        query = job.start(reader.parquet(inbox.path), trigger=trigger)
        try:
            for day in sorted(days):
                staged.move(f"day={day}", inbox)
                process_all_available(query)
                yield day
        finally:
            query.stop()


def process_all_available(query: StreamingQuery) -> None:
    """Wait until a running query has processed all that its source holds now."""
    # The first wait can end on a look at the source that began just before the input came.
    query.processAllAvailable()
    query.processAllAvailable()


class PlannedCrash(Exception):
    """Ends a stream on purpose during a recovery drill."""


def crash_after_batch(job: CommittingJob, stream: DataFrame, batch_id: int) -> None:
    """Run a job until it has stored a batch, and make it fail before it records that progress."""

    def crash(stored_batch: int) -> None:
        if stored_batch == batch_id:
            raise PlannedCrash(f"after batch {batch_id}")

    job.listeners.append(crash)
    try:
        job.catch_up(stream)
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
    finally:
        job.listeners.remove(crash)
