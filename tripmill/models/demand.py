"""One-week forecast of hourly pickups per zone, used as the expected volume for monitoring and fleet planning.

The baseline is the fleet-wide weekly seasonality multiplied by the zone's share of trips. It is adjusted for the zone's
own seasonality and recent level, with both adjustments shrunk toward the baseline when the zone has few trips. The
full history is used.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.operators.curation import filter_valid_trips
from tripmill.session import materialize
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips

HOURS_PER_WEEK = 168

_RECENT_WEEKS = 4

# Prior strength: at this many expected trips, a zone's observed count and the fleet-based estimate have equal weight.
_PRIOR_TRIPS = 200


def forecast_week(valid_trips: DataFrame, history: Period) -> DataFrame:
    """Forecast the 168 hours after ``history`` for each zone with a pickup during it, alongside ``actual_trips``."""
    zone_col = "PULocationID"
    past_trips = F.col("past")
    recent_trips = F.col("recent")
    recent_hours = 24 * min(7 * _RECENT_WEEKS, history.days)
    slot_counts = materialize(
        _aggregate_by_hour_of_week(valid_trips, history, recent_hours)
    )
    zone_totals = slot_counts.groupBy(zone_col).agg(
        F.sum(past_trips).alias("zone_past"), F.sum(recent_trips).alias("zone_recent")
    )
    # The fleet profile has one row per hour of the week, so it is safe for an unpartitioned window and a broadcast.
    global_window = Window.partitionBy()
    fleet_profile = slot_counts.groupBy("slot").agg(
        (
            F.sum(past_trips)
            / F.greatest(F.sum(F.sum(past_trips)).over(global_window), F.lit(1))
        ).alias("slot_share"),
        F.try_divide(
            F.sum(F.sum(recent_trips)).over(global_window),
            F.sum(F.sum(past_trips)).over(global_window),
        ).alias("recent_share"),
    )

    def shrink_to_prior(expected: Column, observed: Column) -> Column:
        return expected * (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)

    slot_occurrences = F.floor((F.col("slot") + 24 * history.days) / HOURS_PER_WEEK)
    seasonal_mean = F.try_divide(
        shrink_to_prior(F.col("zone_past") * F.col("slot_share"), past_trips),
        slot_occurrences,
    )
    recent_rate = (
        shrink_to_prior(
            F.col("zone_past") * F.col("recent_share"), F.col("zone_recent")
        )
        / recent_hours
    )
    level_factor = recent_rate / (F.col("zone_past") / (24 * history.days))
    return (
        zone_totals.where(F.col("zone_past") > 0)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .join(slot_counts, [zone_col, "slot"], "left")
        .join(F.broadcast(fleet_profile), "slot", "left")
        .fillna(0, ["past", "actual_trips"])
        .select(
            zone_col,
            F.timestamp_add(
                "HOUR", "slot", F.lit(history.end).cast("timestamp_ntz")
            ).alias("hour_start"),
            "actual_trips",
            F.coalesce(seasonal_mean * level_factor, F.lit(0.0)).alias(
                "forecast_trips"
            ),
        )
    )


def forecast_last_week(valid_trips: DataFrame, period: Period = PERIOD) -> DataFrame:
    """Backtest the forecast by holding out the period's last week and predicting it from the earlier trips."""
    return forecast_week(
        valid_trips, Period(period.start, period.end - timedelta(weeks=1))
    )


def hourly_trip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups per zone and hour for the period's last week."""
    return forecast_last_week(filter_valid_trips(read_trips(spark, data_dir)))


def _aggregate_by_hour_of_week(
    valid_trips: DataFrame, history: Period, recent_hours: int
) -> DataFrame:
    """Count ``past``, ``recent`` and forecast-week (``actual_trips``) trips per zone and hour of the week."""
    zone_col = "PULocationID"
    hour_offset = F.col("hour")
    trip_count = F.col("count")
    past_trips = F.when(hour_offset < 0, trip_count).otherwise(0)
    return (
        valid_trips.where(
            F.isnotnull(zone_col)
            & Period(history.start, history.end + timedelta(weeks=1)).contains(
                "pickup_date"
            )
        )
        .groupBy(
            zone_col,
            (
                F.datediff("pickup_date", F.lit(history.end)) * 24
                + F.col("pickup_hour")
            ).alias("hour"),
        )
        .count()
        .withColumn("slot", F.pmod(hour_offset, F.lit(HOURS_PER_WEEK)))
        .groupBy(zone_col, "slot")
        .agg(
            F.sum(past_trips).alias("past"),
            F.sum(F.when(hour_offset >= -recent_hours, past_trips).otherwise(0)).alias(
                "recent"
            ),
            F.sum(trip_count - past_trips).alias("actual_trips"),
        )
    )
