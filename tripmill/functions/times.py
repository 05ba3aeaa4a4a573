"""Date and time helpers. Trip timestamps are timezone-naive and are never converted through the session time zone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.schema import DROPOFF, PICKUP
from tripmill.settings import Period

SECONDS_PER_DAY = 86_400


def epoch_seconds(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to Unix epoch seconds, truncating fractional seconds."""
    return F.unix_timestamp(timestamp_col)


def from_epoch_seconds(seconds: Column | str) -> Column:
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))


def duration_seconds() -> Column:
    """Return dropoff minus pickup, truncating each to whole seconds first: 10:00:00.9 to 10:00:01.1 is one second."""
    return epoch_seconds(DROPOFF) - epoch_seconds(PICKUP)


def fast_to_date(timestamp_col: str) -> Column:
    """Convert a timestamp to a date by division, which is much cheaper than a cast.

    Nearly every job runs this on every trip. Timestamps before 1970 fall back to a cast, because truncating them to
    whole seconds rounds up and could cross midnight.
    """
    timestamp_ntz = F.col(timestamp_col).cast("timestamp_ntz")
    seconds = epoch_seconds(timestamp_ntz)
    date_from_seconds = F.date_from_unix_date((seconds / SECONDS_PER_DAY).cast("int"))
    return F.when(seconds > 0, date_from_seconds).otherwise(timestamp_ntz.cast("date"))


def first_of_month(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def pickup_month(date_col: Column | str = "pickup_date") -> Column:
    """Truncate a date to a start-of-month timestamp, aliased to ``pickup_month`` for the monthly reports."""
    return first_of_month(date_col).cast("timestamp_ntz").alias("pickup_month")


def add_one_month(col_name: str) -> Column:
    return F.col(col_name) + F.make_ym_interval(months=F.lit(1))


def iso_weekday(date_col: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return a constant timestamp column: ``run_time`` if given, otherwise the query start time."""
    return F.current_timestamp() if run_time is None else F.lit(run_time)


def build_date_spine(spark: SparkSession, period: Period, col_name: str) -> DataFrame:
    """Return a DataFrame with one row per date in the period."""
    day_offsets_df = spark.range(period.days, numPartitions=1)
    return day_offsets_df.select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias(col_name)
    )
