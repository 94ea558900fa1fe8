"""SparkSession setup for the CLI."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Applied unless the deployment overrides them. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_or_create_session(app_name: str = "techtide") -> SparkSession:
    """Return the active session, or create one with the recommended settings."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    settings = dict(RECOMMENDED_SETTINGS)
    deployment_conf = SparkConf()
    if spark.sparkContext.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in settings.items():
        if not deployment_conf.contains(name):
            spark.conf.set(name, value)
    return spark
