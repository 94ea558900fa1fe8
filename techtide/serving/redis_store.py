"""Redis-backed store for serving metrics."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from techtide.operators.scores import Metrics
from techtide.schemas import SCORE, TIMELINE_ENTRY
from techtide.settings import RANKINGS, TIMELINE_METRIC, TIMELINE_SIZE, TOTAL_METRIC
from techtide.sources.scratch import materialize

STATE_KEY = "techtide:state"

_COMMANDS_PER_REQUEST = 1000
_READ_ATTEMPTS = 3

# Drains one sorted set into another, summing scores. Unlike a union, it touches no other members.
_MERGE_SORTED_SET_SCRIPT = """
local members = redis.call('ZPOPMIN', KEYS[1], 1000)
while #members > 0 do
    for i = 1, #members, 2 do
        redis.call('ZINCRBY', KEYS[2], members[i + 1], members[i])
    end
    members = redis.call('ZPOPMIN', KEYS[1], 1000)
end
"""


@dataclass(frozen=True)
class RedisStore:
    """Store rankings as sorted sets, the total as a string and the timeline as a newest-first list.

    ``connect`` returns a client. Executors use it to write staging keys in parallel, and a single
    transaction then publishes the write atomically.
    """

    spark: SparkSession
    connect: Callable[[], Any]

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> "RedisStore":
        """Create a store from a ``redis://`` URL."""
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError("Reaching Redis needs the 'redis' package.") from exc
        return cls(spark, partial(redis.Redis.from_url, url))

    def state(self) -> str | None:
        with self.connect() as client:
            raw_state = client.get(STATE_KEY)
        return None if raw_state is None else raw_state.decode()

    def replace(self, metrics: Metrics, state: str = "") -> None:
        suffix = self._write_draft(metrics.scores)
        entries = _oldest_first(metrics.timeline)
        with self.connect() as client, client.pipeline(transaction=True) as pipeline:
            for key in (*RANKINGS, TOTAL_METRIC):
                if client.exists(key + suffix):
                    pipeline.rename(key + suffix, key)
                else:
                    pipeline.unlink(key)
            pipeline.unlink(TIMELINE_METRIC)
            _commit_transaction(pipeline, entries, state)

    def add(self, increments: Metrics, state: str) -> None:
        suffix = self._write_draft(increments.scores)
        entries = _oldest_first(increments.timeline)
        with self.connect() as client, client.pipeline(transaction=True) as pipeline:
            # WATCH makes Redis reject a duplicate batch if the client retries after a disconnect.
            pipeline.watch(STATE_KEY)
            if client.get(STATE_KEY) != state.encode():
                pipeline.multi()
                for key in RANKINGS:
                    pipeline.eval(_MERGE_SORTED_SET_SCRIPT, 2, key + suffix, key)
                pipeline.incrby(
                    TOTAL_METRIC, int(client.get(TOTAL_METRIC + suffix) or 0)
                )
                _commit_transaction(pipeline, entries, state)
            client.unlink(*(key + suffix for key in (*RANKINGS, TOTAL_METRIC)))

    def leaders(self, ranking_size: int, timeline_size: int) -> Metrics:
        if min(ranking_size, timeline_size) < 1:
            raise ValueError("Both sizes must be at least 1.")
        with self.connect() as client, client.pipeline(transaction=True) as pipeline:
            pipeline.get(TOTAL_METRIC)
            pipeline.lrange(TIMELINE_METRIC, 0, timeline_size - 1)
            for key in RANKINGS:
                pipeline.zrevrange(key, 0, ranking_size - 1, withscores=True)
            total, entries, *rankings = pipeline.execute()
        scores = _total_rows(total)
        for key, members in zip(RANKINGS, rankings, strict=True):
            scores += [(key, member.decode(), int(score)) for member, score in members]
        return Metrics(
            self.spark.createDataFrame(scores, SCORE), self._timeline(entries)
        )

    def read(self, members_per_request: int = 10_000) -> Metrics:
        """Snapshot all metrics to scratch storage, for example to seed a store.

        Tasks paginate by rank, and ranks shift when scores change. Every batch changes the total,
        so the read is retried if the total changes during it. Pause the writer if retries run out.
        """
        with self.connect() as client:
            for _ in range(_READ_ATTEMPTS):
                total = client.get(TOTAL_METRIC)
                scores = self.spark.createDataFrame(_total_rows(total), SCORE)
                for key in RANKINGS:
                    page_offsets = self.spark.range(
                        0, client.zcard(key), members_per_request
                    )
                    scores = scores.union(
                        self._read_ranks(key, page_offsets, members_per_request)
                    )
                entries = client.lrange(TIMELINE_METRIC, 0, TIMELINE_SIZE - 1)
                snapshot = Metrics(materialize(scores), self._timeline(entries))
                if client.get(TOTAL_METRIC) == total:
                    return snapshot
        raise RuntimeError(
            "The scores changed whenever they were read. Pause their writer."
        )

    def _timeline(self, newest_first: list[bytes]) -> DataFrame:
        entries = [
            (index, entry.decode())
            for index, entry in enumerate(reversed(newest_first))
        ]
        return self.spark.createDataFrame(entries, TIMELINE_ENTRY)

    def _read_ranks(
        self, key: str, page_offsets: DataFrame, page_size: int
    ) -> DataFrame:
        connect = self.connect

        def read_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with connect() as client:
                for offset in (
                    rank for batch in batches for rank in batch["id"].tolist()
                ):
                    members = client.zrange(
                        key, offset, offset + page_size - 1, withscores=True
                    )
                    rows = [
                        (key, member.decode(), int(score)) for member, score in members
                    ]
                    yield pd.DataFrame(rows, columns=["metric", "member_name", "score"])

        return page_offsets.mapInPandas(read_partition, SCORE)

    def _write_draft(self, scores: DataFrame) -> str:
        """Write scores to staging keys and return their unique suffix. Tasks are safe to retry."""
        connect = self.connect
        suffix = f":draft:{uuid4().hex}"

        def write_partition(rows: Iterator[Row]) -> None:
            with connect() as client:
                for chunk in batched(rows, _COMMANDS_PER_REQUEST):
                    pipeline = client.pipeline(transaction=False)
                    for metric, member, score in chunk:
                        if metric == TOTAL_METRIC:
                            pipeline.set(metric + suffix, score)
                        else:
                            pipeline.zadd(metric + suffix, {member: score})
                    pipeline.execute()

        scores.select("metric", "member_name", "score").foreachPartition(
            write_partition
        )
        return suffix


def _total_rows(total: bytes | None) -> list[tuple]:
    return [] if total is None else [(TOTAL_METRIC, "", int(total))]


def _oldest_first(timeline: DataFrame) -> list[str]:
    latest_entries = timeline.orderBy(desc("entry_id")).take(TIMELINE_SIZE)
    return [entry["entry_json"] for entry in reversed(latest_entries)]


def _commit_transaction(pipeline: Any, entries: list[str], state: str) -> None:
    if entries:
        pipeline.lpush(TIMELINE_METRIC, *entries)
        pipeline.ltrim(TIMELINE_METRIC, 0, TIMELINE_SIZE - 1)
    pipeline.set(STATE_KEY, state)
    pipeline.execute()
