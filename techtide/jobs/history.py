"""Stored mentions and their all-time scores, restated when the vocabulary changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from techtide.functions.columns import zero_if_null
from techtide.operators.joins import skew_aware_join
from techtide.operators.scores import SCORE_KEY, compute_scores, with_total
from techtide.operators.watch_terms import match_watch_terms
from techtide.schemas import SCORE
from techtide.settings import TOTAL_METRIC
from techtide.sources.scratch import materialize, temporary_folder
from techtide.sources.table_group import TableGroup

_SCHEMAS = {
    "vocabulary": "keyword STRING",
    "mentions": "event_id STRING, repo_name STRING, event_time TIMESTAMP, keyword STRING",
    "scores": SCORE,
}


class MentionHistory:
    """The ``vocabulary``, ``mentions`` and ``scores`` tables, updated atomically.

    A vocabulary is a table of any size with a ``keyword`` column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tables = TableGroup(spark, path, _SCHEMAS)

    def start_from(self, events: DataFrame, vocabulary: DataFrame) -> None:
        """Initialise the history with the mentions in ``events``. No-op if it already exists."""
        txn = self.tables.begin()
        if txn.version == 0:
            keywords = txn.replace(
                "vocabulary", vocabulary.select("keyword").distinct()
            )
            mentions = txn.replace("mentions", match_watch_terms(events, keywords))
            txn.replace("scores", with_total(compute_scores(mentions)))
            txn.commit()

    def restate(self, events: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Apply a new vocabulary incrementally, scanning ``events`` only for added keywords.

        Returns one row per member with its ``old_score``, ``removed`` and ``added`` mention counts,
        and new ``score``. Ranking members whose score drops to 0 are deleted from the stored
        scores. Applying the current vocabulary is a no-op.
        """
        txn = self.tables.begin()
        old_vocab = txn.read("vocabulary")
        new_vocab = vocabulary.select("keyword").distinct()
        with temporary_folder(self.tables.spark, "vocabulary") as folder:
            removed_terms = materialize(old_vocab.subtract(new_vocab), folder)
            added_terms = materialize(new_vocab.subtract(old_vocab), folder)
            stored = txn.read("mentions")
            added = materialize(
                match_watch_terms(events, added_terms).select(stored.columns), folder
            )
            removed = skew_aware_join(stored, removed_terms, "keyword", "semi")
            report = materialize(
                _compute_score_deltas(txn.read("scores"), removed, added)
            )
            if not removed_terms.isEmpty():
                retained = skew_aware_join(stored, removed_terms, "keyword", "anti")
                txn.replace("mentions", retained.unionByName(added))
            elif not added_terms.isEmpty():
                txn.append("mentions", added)
            else:
                return report
        should_retain = (col("score") > 0) | (col("metric") == TOTAL_METRIC)
        txn.replace("scores", report.where(should_retain))
        txn.replace("vocabulary", new_vocab)
        txn.commit()
        return report


def _compute_score_deltas(
    scores: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    deltas = {"removed": compute_scores(removed), "added": compute_scores(added)}
    df = with_total(scores).withColumnRenamed("score", "old_score")
    for name, delta in deltas.items():
        df = df.unionByName(
            delta.withColumnRenamed("score", name), allowMissingColumns=True
        )
    sums = (zero_if_null(F.sum(name)).alias(name) for name in ("old_score", *deltas))
    members = df.groupBy(SCORE_KEY).agg(*sums)
    return members.withColumn("score", expr("old_score - removed + added"))
