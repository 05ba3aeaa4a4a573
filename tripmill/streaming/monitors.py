"""Streaming monitors for data quality defects by vendor and pickup time, and for late-arriving trips."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.times import fast_to_date
from tripmill.lakehouse import Lakehouse
from tripmill.operators.curation import CURATION_SQL
from tripmill.operators.joins import broadcast_if_small
from tripmill.quality.monitoring import defect_indicators
from tripmill.schema import PICKUP
from tripmill.sources.tables import rebalance_by_partition
from tripmill.streaming.feeds import (
    AVAILABLE_NOW,
    LAST_BATCH_KEY,
    TriggerConfig,
    run_stream_to_completion,
    start_upsert_stream,
    start,
    read_trip_stream,
)

_LOAD, _DAY = "ingestion_timestamp", "load_date"


def watch_quality(
    lake: Lakehouse,
    feed_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    length: str = "6 hours",
    slide: str = "3 hours",
) -> StreamingQuery:
    """Maintain a table of trip and defect counts per vendor over sliding windows of pickup time."""
    period = lake.settings.period
    defect_columns = defect_indicators(period)
    windowed_df = (
        read_trip_stream(lake.spark, feed_path, pace)
        .where(period.contains(PICKUP))
        .withColumns(defect_columns)
        .groupBy(
            F.window(PICKUP, length, slide)["start"].alias("window_start"), "VendorID"
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if("removed").alias("removed_records"),
            F.count_if("null_passengers").alias("null_passengers"),
            F.count_if("negative_amount").alias("negative_amounts"),
        )
    )
    table = lake.table(lake.settings.tables.quality_windows)
    return start_upsert_stream(
        windowed_df, table, ["window_start", "VendorID"], pace, state_partitions=8
    )


def watch_lateness(
    lake: Lakehouse,
    feed_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    allowance: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Maintain per-load counts of trips picked up more than ``allowance`` before the latest pickup of earlier loads.

    Spark's watermark advances per micro-batch, so counts based on it would depend on batch boundaries. Instead, the
    table itself tracks event-time progress per load. Each load's pickup times are also stored, so its counts can be
    recomputed when more of its rows arrive, or when an earlier load arrives out of order and changes its cutoff. The
    result is therefore independent of arrival order and batching.
    """
    table, history_table = (
        lake.table(name)
        for name in (lake.settings.tables.late_trips, lake.settings.tables.load_pickups)
    )
    pickups_df = (
        read_trip_stream(lake.spark, feed_path, pace)
        .where(lake.settings.period.contains(PICKUP))
        .select(_LOAD, PICKUP)
    )

    def process_batch(batch_df: DataFrame, batch_properties: dict) -> None:
        pickup_counts_df = (
            batch_df.groupBy(_LOAD, PICKUP)
            .agg(F.count("*").alias("records"))
            .withColumn(_DAY, fast_to_date(_LOAD))
        )
        if not table.release():
            history_table.replace(
                rebalance_by_partition(pickup_counts_df, [_DAY]),
                [_DAY],
                batch_properties,
            )
        elif (
            history_table.properties()[LAST_BATCH_KEY]
            < batch_properties[LAST_BATCH_KEY]
        ):
            history_table.append(
                rebalance_by_partition(pickup_counts_df, [_DAY]),
                properties=batch_properties,
            )
        existing_df = table.read() if table.release() else None
        table.replace(
            update_late_trip_counts(
                existing_df, batch_df, history_table.read(), allowance
            ),
            properties=batch_properties,
        )

    return start(pickups_df, table, process_batch, pace)


def update_late_trip_counts(
    existing_df: DataFrame | None,
    batch_df: DataFrame,
    history_df: DataFrame,
    allowance: timedelta,
) -> DataFrame:
    """Return the updated late trip counts per load. ``history_df`` must already include the pickups in ``batch_df``.

    History is read only for load dates on which a load has new pickups or a changed cutoff.
    """
    pickups_df = batch_df.select(_LOAD, F.col(PICKUP).alias("latest_pickup"))
    if existing_df is None:
        return _count_late_trips(
            history_df, broadcast_if_small(_compute_cutoffs(pickups_df, allowance))
        )
    cutoffs_df = broadcast_if_small(
        _compute_cutoffs(
            pickups_df.union(existing_df.select(*pickups_df.columns)), allowance
        )
    )
    changed_cutoffs_df = existing_df.select(_LOAD, "cutoff").subtract(
        cutoffs_df.select(_LOAD, "cutoff")
    )
    stale_days_df = (
        changed_cutoffs_df.select(fast_to_date(_LOAD))
        .union(batch_df.select(fast_to_date(_LOAD)))
        .distinct()
    )
    is_stale = F.col(_DAY).isin([day for (day,) in stale_days_df.collect()])
    unchanged_df = (
        existing_df.withColumn(_DAY, fast_to_date(_LOAD)).where(~is_stale).drop(_DAY)
    )
    return _count_late_trips(history_df.where(is_stale), cutoffs_df).unionByName(
        unchanged_df
    )


def late_trips_by_load(lake: Lakehouse) -> DataFrame:
    """Return each load's trip count, cutoff, late trip count and number of distinct pickup dates with late trips."""
    loads_df = lake.table(lake.settings.tables.late_trips).read()
    return loads_df.select(_LOAD, "records", "cutoff", "late_records", "late_dates")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips in ``data_dir`` through the quality monitor and return the final windowed counts."""
    lake = run_stream_to_completion(spark, data_dir, watch_quality)
    return lake.table(lake.settings.tables.quality_windows).read().drop("updated_at")


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips in ``data_dir`` through the lateness monitor and return the final row for each load."""
    return late_trips_by_load(run_stream_to_completion(spark, data_dir, watch_lateness))


def _count_late_trips(history_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    is_late = F.col(PICKUP) < F.col("cutoff")
    return (
        history_df.join(cutoffs_df, _LOAD)
        .groupBy(*cutoffs_df.columns)
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.when(is_late, F.col("records")).otherwise(0)).alias("late_records"),
            F.count_distinct(F.when(is_late, fast_to_date(PICKUP))).alias("late_dates"),
        )
    )


def _compute_cutoffs(pickups_df: DataFrame, allowance: timedelta) -> DataFrame:
    """Return each load's latest pickup and cutoff, using a two-level running max: within each day and across days."""
    max_pickup = F.max("latest_pickup")
    loads_df = (
        pickups_df.groupBy(_LOAD)
        .agg(max_pickup.alias("latest_pickup"))
        .withColumn("day", fast_to_date(_LOAD))
    )
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    intraday_window = (
        Window.partitionBy("day")
        .orderBy(_LOAD)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = loads_df.groupBy("day").agg(max_pickup.alias("latest_pickup"))
    prior_max_pickup = F.greatest("reached_before", max_pickup.over(intraday_window))
    return loads_df.join(
        daily_df.select(
            "day", max_pickup.over(prior_days_window).alias("reached_before")
        ),
        "day",
        "left",
    ).select(
        _LOAD, "latest_pickup", (prior_max_pickup - F.lit(allowance)).alias("cutoff")
    )


QUALITY_WINDOWS_SQL = f"""
WITH {CURATION_SQL},
windowed AS (
    SELECT *, pickup_date + to_hours(pickup_hour // 3 * 3 - unnest([0, 3])) AS window_start FROM judged WHERE in_period
)
SELECT window_start, VendorID, count(*) AS records, count(*) FILTER (NOT is_kept) AS removed_records,
    count(*) FILTER (passenger_count IS NULL) AS null_passengers, count(*) FILTER (total_amount < 0) AS negative_amounts
FROM windowed GROUP BY ALL
"""

LATE_TRIPS_SQL = f"""
WITH {CURATION_SQL},
timed AS (
    SELECT *, max(tpep_pickup_datetime) OVER earlier_loads - INTERVAL 24 HOURS AS cutoff FROM judged WHERE in_period
    WINDOW earlier_loads AS (
        ORDER BY ingestion_timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT ingestion_timestamp, count(*) AS records, cutoff,
    count(*) FILTER (tpep_pickup_datetime < cutoff) AS late_records,
    count(DISTINCT pickup_date) FILTER (tpep_pickup_datetime < cutoff) AS late_dates
FROM timed GROUP BY ALL
"""
