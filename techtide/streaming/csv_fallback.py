"""CSV sink for window results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from techtide.operators.windows import (
    WINDOW_BOUNDS,
    BY_KEYWORD_AND_REPO,
    MINUTE_WINDOWS,
    Windowing,
    counts_schema,
    list_repositories,
)
from techtide.streaming.windows import WindowIncrements, VersionedWindows

# Quote every field and double any embedded quotes to preserve whitespace and line breaks.
CSV = {
    "format": "csv",
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class CsvFallback(VersionedWindows):
    """Writes the window counts of a stream of mentions as CSV, for use without a serving store.

    Each window has one row per keyword and repository, so field size does not grow with traffic.
    Rows in later ``batch`` partitions supersede earlier rows with the same key.
    """

    def __init__(
        self, spark: SparkSession, path: str, windowing: Windowing = MINUTE_WINDOWS
    ):
        increments = WindowIncrements(BY_KEYWORD_AND_REPO, windowing)
        super().__init__(
            spark, path, increments, counts_schema(increments.keys), windowing, CSV
        )

    def read(self) -> DataFrame:
        """Return the current count and repository list for each window and keyword."""
        counts = self.output.read().fillna("", subset=list(BY_KEYWORD_AND_REPO))
        latest = max_by("event_count", "batch").alias("event_count")
        return list_repositories(
            counts.groupBy(*WINDOW_BOUNDS, *BY_KEYWORD_AND_REPO).agg(latest)
        )
