"""The two Gold metrics. Each reads only the Silver columns it needs and supports streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.numbers import rounded_sql
from tripmill.functions.times import pickup_month
from tripmill.settings import REPORT_MONTH, Period


def monthly_amount(silver: DataFrame) -> DataFrame:
    """Compute the mean total amount per pickup month. Refunds and outliers are included, as they are real payments."""
    return _mean_and_count(
        silver, pickup_month(), "total_amount", count_as="total_trips"
    )


def hourly_passengers(
    silver: DataFrame, report_month: Period = REPORT_MONTH
) -> DataFrame:
    """Compute mean passengers per trip by hour of day in ``report_month``, using only valid passenger counts."""
    eligible_trips = silver.where(
        report_month.contains("pickup_date") & F.col("has_valid_passenger_count")
    )
    return _mean_and_count(
        eligible_trips,
        F.col("pickup_hour"),
        "passenger_count",
        count_as="valid_passenger_records",
    )


def stack_metrics(monthly: DataFrame, hourly: DataFrame) -> DataFrame:
    """Union both metrics into one schema: ``metric``, ``bucket`` (``YYYY-MM`` or ``HH``), ``average``, ``records``."""
    month = F.substring(F.col("pickup_month").cast("string"), 1, 7)
    hour = F.format_string("%02d", "pickup_hour")
    by_month = monthly.select(
        F.lit("monthly_amount"), month, "avg_total_amount", "total_trips"
    )
    by_hour = hourly.select(
        F.lit("hourly_passenger"),
        hour,
        "avg_passenger_count",
        "valid_passenger_records",
    )
    return by_month.union(by_hour).toDF("metric", "bucket", "average", "records")


def _mean_and_count(
    trips: DataFrame, group_key: Column, measure: str, count_as: str
) -> DataFrame:
    return trips.groupBy(group_key).agg(
        F.round(F.avg(measure), 2).alias(f"avg_{measure}"), F.count("*").alias(count_as)
    )


# DuckDB CTEs for both metrics and their union, computed from the ``kept`` CTE.
METRICS_SQL = f"""
monthly AS (
    SELECT pickup_month, {rounded_sql("avg(total_amount)")} AS avg_total_amount, count(*) AS total_trips
    FROM kept GROUP BY pickup_month
),
hourly AS (
    SELECT pickup_hour, {rounded_sql("avg(passenger_count)")} AS avg_passenger_count,
        count(*) AS valid_passenger_records
    FROM kept WHERE pickup_month = '2023-05-01' AND passenger_count > 0 GROUP BY pickup_hour
),
stacked (metric, bucket, average, records) AS (
    SELECT 'monthly_amount', strftime(pickup_month, '%Y-%m'), avg_total_amount, total_trips FROM monthly
    UNION ALL
    SELECT 'hourly_passenger', printf('%02d', pickup_hour), avg_passenger_count, valid_passenger_records FROM hourly
)"""
