"""Dashboard datasets: chart series from Gold, daily rolling metrics, and a self-service cube."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import rounded_sql
from tripmill.functions.reshape import labeled_struct_array
from tripmill.functions.times import build_date_spine, pickup_month
from tripmill.lakehouse import Lakehouse
from tripmill.operators import metrics
from tripmill.operators.curation import CURATION_SQL, build_silver
from tripmill.operators.metrics import METRICS_SQL
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips


def build_chart_series(monthly: DataFrame, hourly: DataFrame) -> DataFrame:
    """Build the four charts as ``series``, ``bucket`` and ``value`` rows, using only the two Gold metrics."""
    count_fields = {"value": F.col("records").cast("double")}
    avg_fields = {"value": F.col("average")}
    monthly_series = labeled_struct_array(
        "series", {"monthly_trips": count_fields, "monthly_avg_amount": avg_fields}
    )
    hourly_series = labeled_struct_array(
        "series", {"hourly_trips": count_fields, "hourly_avg_passengers": avg_fields}
    )
    points = F.inline(
        F.when(F.col("metric") == "monthly_amount", monthly_series).otherwise(
            hourly_series
        )
    )
    return (
        metrics.stack_metrics(monthly, hourly)
        .select("bucket", points)
        .select("series", "bucket", "value")
    )


def compute_occupancy_extremes(hourly: DataFrame) -> DataFrame:
    """Return the minimum and maximum of the hourly mean passenger counts."""
    return hourly.agg(
        F.min("avg_passenger_count").alias("min_avg"),
        F.max("avg_passenger_count").alias("max_avg"),
    )


def build_daily_series(
    silver: DataFrame, period: Period = PERIOD, window_days: int = 7
) -> DataFrame:
    """Compute the trip count and mean total amount for every date in the period, daily and over a trailing window."""
    daily = silver.groupBy("pickup_date").agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("takings"),
        F.count("total_amount").alias("amounts"),
    )
    gap_filled = (
        build_date_spine(silver.sparkSession, period, "pickup_date")
        .join(daily, "pickup_date", "left")
        .fillna(0, "trips")
    )
    rolling_window = Window.orderBy("pickup_date").rowsBetween(1 - window_days, 0)
    rolling_mean = F.try_divide(
        F.sum("takings").over(rolling_window), F.sum("amounts").over(rolling_window)
    )
    return gap_filled.select(
        "pickup_date",
        F.col("trips").alias("total_trips"),
        F.try_divide("takings", "amounts").alias("avg_total_amount"),
        F.sum("trips").over(rolling_window).alias(f"trips_{window_days}d"),
        rolling_mean.alias(f"avg_total_amount_{window_days}d"),
    )


def trip_cube(silver: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and occupancy by month, vendor and payment type, including all subtotals.

    ``rolled_up`` is the grouping ID, with bits 4, 2 and 1 for month, vendor and payment type; it distinguishes a
    subtotal from a null code. Trips are pre-aggregated at the finest grain before the cube, so each trip is aggregated
    once rather than eight times.
    """
    dimensions = ("pickup_month", "VendorID", "payment_type")
    valid_passengers = F.when(F.col("passenger_count") > 0, F.col("passenger_count"))
    pre_aggregated = silver.groupBy(pickup_month(), "VendorID", "payment_type").agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("takings"),
        F.sum(valid_passengers).alias("passengers"),
        F.count(valid_passengers).alias("counted"),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("trips").alias("total_trips"),
        F.round(F.sum("takings"), 2).alias("net_amount"),
        F.try_divide(F.sum("passengers"), F.sum("counted")).alias(
            "avg_passenger_count"
        ),
    )
    return cube.select(
        "rolled_up", *dimensions, "total_trips", "net_amount", "avg_passenger_count"
    )


def publish_cube(lakehouse: Lakehouse) -> DataFrame:
    """Rebuild the Gold cube from the current Silver table, overwrite it, and return it."""
    table = lakehouse.table(lakehouse.settings.tables.trip_cube)
    table.replace(trip_cube(lakehouse.silver.read()))
    return table.read()


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series: monthly trips, monthly mean total amount, hourly trips and hourly mean passengers."""
    silver = build_silver(read_trips(spark, data_dir))
    return build_chart_series(
        metrics.monthly_amount(silver), metrics.hourly_passengers(silver)
    )


def hourly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest hourly mean of passengers per trip in the report month."""
    return compute_occupancy_extremes(
        metrics.hourly_passengers(build_silver(read_trips(spark, data_dir)))
    )


def daily_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of trip count and mean total amount, with seven-day rolling metrics."""
    return build_daily_series(build_silver(read_trips(spark, data_dir)))


def trip_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the self-service cube for the trips in ``data_dir`` and return the table."""
    return publish_cube(
        Lakehouse.scratch(spark).with_inputs(
            silver=build_silver(read_trips(spark, data_dir))
        )
    )


CHART_SERIES_SQL = f"""
WITH {CURATION_SQL}, {METRICS_SQL}
SELECT if(metric = 'monthly_amount', 'monthly_trips', 'hourly_trips') AS series, bucket, records::DOUBLE AS value
FROM stacked
UNION ALL
SELECT if(metric = 'monthly_amount', 'monthly_avg_amount', 'hourly_avg_passengers'), bucket, average FROM stacked
"""

OCCUPANCY_EXTREMES_SQL = f"""
WITH {CURATION_SQL}, {METRICS_SQL}
SELECT min(avg_passenger_count) AS min_avg, max(avg_passenger_count) AS max_avg FROM hourly
"""

DAILY_SERIES_SQL = f"""
WITH {CURATION_SQL},
days AS (SELECT DATE '2023-01-01' + n::INTEGER AS day FROM range(151) AS numbers (n)),
spread AS (SELECT pickup_date, total_amount, unnest(range(7))::INTEGER AS age FROM kept)
SELECT day AS pickup_date,
    count(*) FILTER (age = 0) AS total_trips, avg(total_amount) FILTER (age = 0) AS avg_total_amount,
    count(age) AS trips_7d, avg(total_amount) AS avg_total_amount_7d
FROM days LEFT JOIN spread ON day = spread.pickup_date + age GROUP BY day
"""

TRIP_CUBE_SQL = f"""
WITH {CURATION_SQL}
SELECT grouping(pickup_month, VendorID, payment_type)::INTEGER AS rolled_up, pickup_month, VendorID, payment_type,
    count(*) AS total_trips, {rounded_sql("sum(total_amount)")} AS net_amount,
    avg(passenger_count) FILTER (passenger_count > 0) AS avg_passenger_count
FROM kept GROUP BY CUBE (pickup_month, VendorID, payment_type) HAVING total_trips > 0
"""
