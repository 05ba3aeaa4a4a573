"""Fleet utilization reports: occupancy by weekday and hour, and peak concurrent trips."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.times import (
    SECONDS_PER_DAY,
    build_date_spine,
    epoch_seconds,
    from_epoch_seconds,
    iso_weekday,
    pickup_month,
)
from tripmill.operators.curation import CURATION_SQL, filter_valid_trips
from tripmill.schema import DROPOFF, PICKUP
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips


def compute_weekly_occupancy(valid_trips: DataFrame) -> DataFrame:
    """Compute passengers per trip by month, weekday and hour, and the share of trips with a valid passenger count."""
    valid_passengers = F.when(F.col("passenger_count") > 0, F.col("passenger_count"))
    return valid_trips.groupBy(
        pickup_month(),
        iso_weekday("pickup_date").alias("pickup_weekday"),
        "pickup_hour",
    ).agg(
        F.count("*").alias("total_trips"),
        F.count(valid_passengers).alias("valid_passenger_records"),
        F.coalesce(F.sum(valid_passengers), F.lit(0.0)).alias("passengers"),
        F.avg(valid_passengers).alias("avg_passenger_count"),
        (F.count(valid_passengers) / F.count("*")).alias("valid_share"),
    )


def compute_daily_peak_concurrency(
    valid_trips: DataFrame, period: Period = PERIOD
) -> DataFrame:
    """Compute each date's peak number of concurrent trips and the first second at which it occurs.

    Uses a sweep line: each trip emits +1 at pickup and -1 at dropoff. The deltas are summed per second, so a date
    has at most 86,400 rows. The maximum running sum since midnight is computed independently for each date, and only
    then are the trips still in progress at midnight carried over from earlier dates.
    """

    def build_event(timestamp: Column | str, delta: int) -> Column:
        return F.struct(
            epoch_seconds(timestamp).alias("second"), F.lit(delta).alias("change")
        )

    epoch_second = F.col("second")
    midnight_events = build_date_spine(valid_trips.sparkSession, period, "day").select(
        build_event(F.col("day").cast("timestamp_ntz"), 0)
    )
    intraday_window = (
        Window.partitionBy("service_date")
        .orderBy(epoch_second)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_stats = (
        valid_trips.select(
            F.explode(F.array(build_event(PICKUP, 1), build_event(DROPOFF, -1))).alias(
                "event"
            )
        )
        .union(midnight_events)
        .groupBy("event.second")
        .agg(F.sum("event.change").alias("change"))
        .withColumn(
            "service_date",
            F.date_from_unix_date(F.floor(epoch_second / SECONDS_PER_DAY).cast("int")),
        )
        .where(F.col("service_date") < period.end)
        .withColumn("rise", F.sum("change").over(intraday_window))
        .groupBy("service_date")
        .agg(
            F.max("rise").alias("rise"),
            F.max_by(
                epoch_second, F.col("rise") * SECONDS_PER_DAY - epoch_second
            ).alias("second"),
            F.sum("change").alias("change"),
        )
    )
    active_at_midnight = F.sum("change").over(Window.orderBy("service_date")) - F.col(
        "change"
    )
    peaks = daily_stats.select(
        "service_date",
        (active_at_midnight + F.col("rise")).alias("peak_trips"),
        from_epoch_seconds(epoch_second).alias("peak_at"),
    )
    return peaks.where(period.contains("service_date") & (F.col("peak_trips") > 0))


def weekday_hour_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly passenger metric for every month and weekday."""
    return compute_weekly_occupancy(filter_valid_trips(read_trips(spark, data_dir)))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent trips, as a measure of active fleet size."""
    return compute_daily_peak_concurrency(
        filter_valid_trips(read_trips(spark, data_dir))
    )


WEEKLY_OCCUPANCY_SQL = f"""
WITH {CURATION_SQL}
SELECT pickup_month, isodow(pickup_date)::INTEGER AS pickup_weekday, pickup_hour, count(*) AS total_trips,
    count(*) FILTER (passenger_count > 0) AS valid_passenger_records,
    coalesce(sum(passenger_count) FILTER (passenger_count > 0), 0) AS passengers,
    avg(passenger_count) FILTER (passenger_count > 0) AS avg_passenger_count,
    valid_passenger_records / total_trips AS valid_share
FROM kept GROUP BY pickup_month, pickup_weekday, pickup_hour
"""

DAILY_PEAK_CONCURRENCY_SQL = f"""
WITH {CURATION_SQL},
changes (moment, change) AS (
    SELECT date_trunc('second', tpep_pickup_datetime), 1 FROM kept
    UNION ALL SELECT date_trunc('second', tpep_dropoff_datetime), -1 FROM kept
    UNION ALL SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 DAY)), 0
),
levels AS (SELECT moment, (sum(change) OVER (ORDER BY moment))::BIGINT AS under_way FROM changes)
SELECT moment::DATE AS service_date, under_way AS peak_trips, moment AS peak_at
FROM levels WHERE under_way > 0 AND moment < '2023-06-01'
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY under_way DESC, moment) = 1
"""
