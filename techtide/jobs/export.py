"""Recompute the serving metrics from stored mentions."""

from pyspark.sql import DataFrame

from techtide.operators.batches import with_batch_id
from techtide.operators.scores import Metrics, compute_scores, with_total
from techtide.operators.timeline import (
    batch_snapshots,
    encode_entries,
    get_latest_entries,
)
from techtide.serving.store import KeyValueStore
from techtide.sources.scratch import materialize, temporary_folder


def export_metrics(mentions: DataFrame, store: KeyValueStore) -> None:
    """Overwrite the four metrics in a key-value store with values computed from ``mentions``."""
    with temporary_folder(mentions.sparkSession, "export") as temp_dir:
        mentions = materialize(
            mentions.select("keyword", "repo_name", "collected_at"), temp_dir
        )
        entries = encode_entries(batch_snapshots(with_batch_id(mentions)))
        store.replace(
            Metrics(with_total(compute_scores(mentions)), get_latest_entries(entries))
        )
