"""Main streaming job: count keyword mentions per window and update the serving metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from techtide.operators import timeline
from techtide.operators.joins import filter_by_batch_keys
from techtide.operators.mentions import find_mentions
from techtide.operators.messages import decode
from techtide.operators.scores import compute_scores
from techtide.operators.windows import (
    BY_KEYWORD,
    BY_KEYWORD_AND_REPO,
    MINUTE_WINDOWS,
    Windowing,
)
from techtide.serving.store import (
    BATCHES_PER_COMPACTION,
    KeyValueStore,
    ServingStore,
    append_snapshot,
    commit_appends,
)
from techtide.settings import DEFAULT_KEYWORDS, KEYWORD_METRIC
from techtide.streaming.job import CommittingJob
from techtide.streaming.windows import WindowIncrements


class MentionJob(CommittingJob):
    """Consume topic messages and update a serving store on each micro-batch.

    Each batch containing mentions appends its window counts, scores and one timeline snapshot in a
    single commit. If a ``mirror`` is provided, it is fully synced at startup when it differs from
    the store, then updated incrementally after each batch.

    With ``additive``, scores are incremented by the cumulative count of each updated window and
    keyword instead of the batch delta. This overcounts, and is intended for matching the results
    of a legacy store during a parallel run.
    """

    def __init__(
        self,
        store: ServingStore,
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
        windowing: Windowing = MINUTE_WINDOWS,
        mirror: KeyValueStore | None = None,
        *,
        additive: bool = False,
    ):
        super().__init__(store.tables.spark, store.tables.path, windowing)
        self._store = store
        self._keywords = keywords
        self._increments = WindowIncrements(BY_KEYWORD_AND_REPO, windowing)
        self._mirror = mirror
        self._additive = additive
        self.listeners.append(self._after_batch)

    def start(self, messages: DataFrame, **options) -> StreamingQuery:
        self._update_mirror()
        return super().start(messages, **options)

    def transform(self, messages: DataFrame) -> DataFrame:
        return self._increments.of_stream(
            find_mentions(decode(messages), self._keywords)
        )

    def has_stored(self, batch_id: int) -> bool:
        return self._store.tables.snapshot().notes.get("batch_id", -1) >= batch_id

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        txn = self._store.tables.begin()
        counts = txn.append("windows", self._increments.of_batch(batch_df))
        weight_col = "own_count"
        if counts is None:
            return
        if self._additive:
            prior_counts = filter_by_batch_keys(
                txn.read("windows"), counts, ["window_start", *BY_KEYWORD]
            )
            counts = counts.unionByName(prior_counts)
            weight_col = "event_count"
        mentions = counts.withColumnRenamed("matched_keyword", "keyword")
        score_deltas = txn.append(
            "scores", compute_scores(mentions, weight=col(weight_col))
        )
        append_snapshot(txn, _build_timeline_entry(score_deltas, batch_id))
        commit_appends(txn, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return mention counts per window, keyword and repository."""
        return self._store.window_counts()

    def _after_batch(self, batch_id: int) -> None:
        self._update_mirror()
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self._store.compact()

    def _update_mirror(self) -> None:
        if self._mirror is not None:
            self._store.publish_to(self._mirror)


def _build_timeline_entry(added: DataFrame, batch_id: int) -> DataFrame:
    keyword_counts = added.where(col("metric") == KEYWORD_METRIC).select(
        lit(batch_id).cast("long").alias("batch_id"),
        col("member_name").alias("keyword"),
        col("score").alias("mentions"),
    )
    return timeline.encode_entries(
        timeline.snapshots(keyword_counts, current_timestamp())
    )
