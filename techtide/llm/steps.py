"""Checkpoint the steps of a long-running job to shared scratch storage."""

from pyspark.sql import DataFrame

from techtide.sources.scratch import materialize

_STEP_SETTINGS = {
    # Spark otherwise keeps shuffle files until a later garbage collection, so peak disk usage
    # would be the sum of all steps rather than that of the largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker holds several copies of a batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def checkpoint_step(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` as a table that survives executor loss, limiting disk and memory usage.

    The session configuration is restored on exit.
    """
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(df, scratch_dir)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
