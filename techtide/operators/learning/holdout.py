"""Time-based holdout split that reserves the most recent rows for model evaluation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from techtide.functions.times import to_micros
from techtide.settings import HOUR

HOLDOUT_PERIOD = 72 * HOUR


def holdout_cutoff(
    df: DataFrame, time_col: str, period: timedelta = HOLDOUT_PERIOD
) -> Column:
    """Return the latest ``time_col`` value minus ``period``. Rows after this cutoff are held out."""
    latest_micros = df.agg(F.max(unix_micros(time_col))).first()[0]
    return timestamp_micros(lit(latest_micros).cast("long") - to_micros(period))
