"""Post-load audits for Silver: preview, null counts, value ranges, flag counts and retention from Bronze."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import percentage, rounded_sql
from tripmill.functions.reshape import alias_columns
from tripmill.operators.curation import CURATION_SQL, passes_removal_rules, build_silver
from tripmill.schema import DROPOFF, PICKUP
from tripmill.sources.datasets import read_trips

# Columns that downstream consumers depend on, keyed by the suffix of their null count alias.
_REQUIRED_COLUMNS = {
    "vendor_id": "VendorID",
    "total_amount": "total_amount",
    "pickup_datetime": PICKUP,
    "dropoff_datetime": DROPOFF,
    "pickup_date": "pickup_date",
    "pickup_hour": "pickup_hour",
}
_RANGE_COLUMNS = (
    "pickup_date",
    "trip_duration_minutes",
    "total_amount",
    "trip_distance",
)

# Maps each output column to (flag column, flag value that indicates a quality issue).
_FLAG_CHECKS = {
    "missing_passenger_information": ("has_passenger_information", False),
    "invalid_passenger_count_flagged": ("has_valid_passenger_count", False),
    "negative_amount_flagged": ("has_negative_amount", True),
    "zero_distance_flagged": ("has_valid_distance", False),
    "amount_outliers_flagged": ("is_total_amount_outlier", True),
}


def null_counts() -> list[Column]:
    null_aggs = {
        f"null_{name}": F.count_if(F.isnull(column))
        for name, column in _REQUIRED_COLUMNS.items()
    }
    return alias_columns({"total_records": F.count("*")} | null_aggs)


def range_aggregates() -> list[Column]:
    return [
        agg_func(column).alias(f"{agg_func.__name__}_{column}")
        for column in _RANGE_COLUMNS
        for agg_func in (F.min, F.max)
    ]


def flag_counts() -> list[Column]:
    """Return aggregates that count the rows failing each flag check. Null flags are not counted."""
    return alias_columns(
        {
            name: F.count_if(F.col(flag) == failing_value)
            for name, (flag, failing_value) in _FLAG_CHECKS.items()
        }
    )


def retention_metrics(bronze_count: Column, silver_count: Column) -> list[Column]:
    removed_count = bronze_count - silver_count
    return alias_columns(
        {
            "bronze_count": bronze_count,
            "silver_count": silver_count,
            "removed_records": removed_count,
            "removed_percentage": percentage(removed_count, bronze_count),
            "retention_percentage": percentage(silver_count, bronze_count),
        }
    )


def compute_retention(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute retention metrics from the row counts of the stored Bronze and Silver tables."""
    silver_count_df = silver.agg(F.count("*").alias("rows"))
    return silver_count_df.select(
        *retention_metrics(bronze.agg(F.count("*")).scalar(), F.col("rows"))
    )


def run_all_audits(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return all audit metrics as one row, using a single pass over Silver and a count of Bronze."""
    audit_df = silver.agg(*null_counts(), *range_aggregates(), *flag_counts())
    return audit_df.select(
        "*",
        *retention_metrics(bronze.agg(F.count("*")).scalar(), F.col("total_records")),
    )


def preview(silver: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` rows, in no guaranteed order."""
    return silver.limit(num_rows)


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten Silver rows. The outlier flag is still computed from the totals of all valid trips."""
    return preview(build_silver(read_trips(spark, data_dir)))


def silver_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's row count and the null count of each required column."""
    return build_silver(read_trips(spark, data_dir)).agg(*null_counts())


def silver_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum pickup date, duration, total amount and distance in Silver."""
    return build_silver(read_trips(spark, data_dir)).agg(*range_aggregates())


def silver_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver rows that fail each flag check."""
    return build_silver(read_trips(spark, data_dir)).agg(*flag_counts())


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and percentage of trips that curation removes and retains."""
    return read_trips(spark, data_dir).agg(
        *retention_metrics(F.count("*"), F.count_if(passes_removal_rules()))
    )


NULL_COUNTS_SQL = f"""
WITH {CURATION_SQL}
SELECT count(*) AS total_records,
    count(*) - count(VendorID) AS null_vendor_id,
    count(*) - count(total_amount) AS null_total_amount,
    count(*) - count(tpep_pickup_datetime) AS null_pickup_datetime,
    count(*) - count(tpep_dropoff_datetime) AS null_dropoff_datetime,
    count(*) - count(pickup_date) AS null_pickup_date,
    count(*) - count(pickup_hour) AS null_pickup_hour
FROM kept
"""

RANGES_SQL = f"""
WITH {CURATION_SQL}
SELECT min(pickup_date) AS min_pickup_date, max(pickup_date) AS max_pickup_date,
    min(trip_duration_minutes) AS min_trip_duration_minutes, max(trip_duration_minutes) AS max_trip_duration_minutes,
    min(total_amount) AS min_total_amount, max(total_amount) AS max_total_amount,
    min(trip_distance) AS min_trip_distance, max(trip_distance) AS max_trip_distance
FROM kept
"""

RETENTION_SQL = f"""
WITH {CURATION_SQL},
counts AS (SELECT count(*) AS bronze_count, count(*) FILTER (is_kept) AS silver_count FROM judged)
SELECT *, bronze_count - silver_count AS removed_records,
    {rounded_sql("100 * removed_records / nullif(bronze_count, 0)")} AS removed_percentage,
    {rounded_sql("100 * silver_count / nullif(bronze_count, 0)")} AS retention_percentage
FROM counts
"""
