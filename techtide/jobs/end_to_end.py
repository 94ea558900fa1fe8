"""Run the pipeline end to end."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from techtide.jobs.collect import collect_pages
from techtide.jobs.dashboard import Report, refresh_dashboard
from techtide.operators.windows import Windowing
from techtide.serving.store import ServingStore
from techtide.settings import DEFAULT_KEYWORDS
from techtide.sources.topics import FolderTopic
from techtide.streaming.mention_job import MentionJob


def run_all_stages(
    spark: SparkSession,
    pages_path: str,
    work_path: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> Report:
    """Collect landed pages, count their mentions and refresh the dashboard.

    Stages share data only through the ``topic``, ``store`` and ``report`` directories under
    ``work_path``. Landed pages can be arbitrarily old, so late data is never dropped. Reruns are
    incremental and add only new events.
    """
    topic = FolderTopic(f"{work_path}/topic")
    store_path = f"{work_path}/store"
    collect_pages(spark, pages_path, topic, f"{work_path}/published")
    job = MentionJob(
        ServingStore(spark, store_path), keywords, Windowing(lateness=None)
    )
    job.catch_up(topic.subscribe(spark))
    return refresh_dashboard(spark, store_path, f"{work_path}/report")
