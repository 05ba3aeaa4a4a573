"""File-level lineage through curation, used to explain differences between Bronze and the downstream layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.lineage import file_month, file_year
from tripmill.functions.times import fast_to_date, first_of_month, pickup_month
from tripmill.operators.curation import CURATION_SQL, passes_removal_rules
from tripmill.schema import PICKUP
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips


def compute_file_lineage(trips: DataFrame, period: Period = PERIOD) -> DataFrame:
    """Return each source file's Bronze and Silver row counts, and the range and count of its Silver pickup dates."""
    valid_pickup_date = F.when(
        passes_removal_rules(period), fast_to_date(PICKUP)
    ).alias("kept_date")
    valid_count = F.when(F.col("kept_date").isNotNull(), F.col("count")).otherwise(0)
    return (
        trips.groupBy("source_file", valid_pickup_date)
        .count()
        .groupBy("source_file")
        .agg(
            file_year().alias("file_year"),
            file_month().alias("file_month"),
            F.sum("count").alias("bronze_count"),
            F.sum(valid_count).alias("silver_count"),
            F.sum(F.col("count") - valid_count).alias("removed_records"),
            F.min("kept_date").alias("first_pickup_date"),
            F.max("kept_date").alias("last_pickup_date"),
            F.count("kept_date").alias("pickup_dates"),
        )
    )


def count_by_file_and_pickup_month(trips: DataFrame) -> DataFrame:
    """Count trips by file month and pickup month. Bronze is partitioned by the former, Gold is keyed by the latter."""
    months_late = (
        12 * (F.col("file_year") - F.year("happened"))
        + F.col("file_month")
        - F.month("happened")
    )
    return (
        trips.groupBy(
            "source_file", first_of_month(fast_to_date(PICKUP)).alias("happened")
        )
        .count()
        .groupBy(
            file_year().alias("file_year"), file_month().alias("file_month"), "happened"
        )
        .agg(F.sum("count").alias("records"))
        .select(
            "file_year",
            "file_month",
            pickup_month("happened"),
            months_late.alias("months_late"),
            "records",
        )
    )


def source_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze and Silver row counts for each source file."""
    return compute_file_lineage(read_trips(spark, data_dir))


def file_month_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by file month and pickup month to show where the two differ."""
    return count_by_file_and_pickup_month(read_trips(spark, data_dir))


_FILE_PERIOD_SQL = """
    try_cast(regexp_extract(source_file, 'year=([0-9]{4})', 1) AS INTEGER) AS file_year,
    try_cast(regexp_extract(source_file, 'month=([0-9]{2})', 1) AS INTEGER) AS file_month"""

FILE_LINEAGE_SQL = f"""
WITH {CURATION_SQL}
SELECT source_file, {_FILE_PERIOD_SQL},
    count(*) AS bronze_count, count(*) FILTER (is_kept) AS silver_count,
    count(*) FILTER (NOT is_kept) AS removed_records,
    min(pickup_date) FILTER (is_kept) AS first_pickup_date, max(pickup_date) FILTER (is_kept) AS last_pickup_date,
    count(DISTINCT pickup_date) FILTER (is_kept) AS pickup_dates
FROM judged GROUP BY source_file
"""

FILE_MONTH_MISMATCH_SQL = f"""
WITH {CURATION_SQL}, filed AS (SELECT {_FILE_PERIOD_SQL}, pickup_month FROM judged)
SELECT *, (12 * (file_year - year(pickup_month)) + file_month - month(pickup_month))::INTEGER AS months_late,
    count(*) AS records
FROM filed GROUP BY ALL
"""
