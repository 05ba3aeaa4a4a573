"""Data quality monitoring over time: spikes in daily defect rates, gaps in vendor feeds and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.reshape import labeled_struct_array
from tripmill.functions.times import (
    fast_to_date,
    epoch_seconds,
    from_epoch_seconds,
    add_one_month,
    pickup_month,
)
from tripmill.operators.curation import (
    CURATION_SQL,
    passes_removal_rules,
    filter_valid_trips,
)
from tripmill.operators.ranks import log_scale_bucket, with_running_totals, value_counts
from tripmill.quality.evidence import anomaly_conditions
from tripmill.schema import MEASURE_COLUMNS, PICKUP
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips


def defect_indicators(period: Period = PERIOD) -> dict[str, Column]:
    """Return the condition for each defect monitored among the trips in ``period``."""
    return {"removed": ~passes_removal_rules(period)} | {
        name: anomaly_conditions()[name]
        for name in ("null_passengers", "negative_amount")
    }


def compute_daily_alerts(
    trips: DataFrame, period: Period = PERIOD, baseline_days: int = 7, factor: float = 2
) -> DataFrame:
    """Compute each indicator's daily rate, and set ``alert`` where it exceeds ``factor`` times the trailing baseline."""
    affected_counts = labeled_struct_array(
        "indicator",
        {
            name: {"affected": F.count_if(c)}
            for name, c in defect_indicators(period).items()
        },
    )
    daily_counts = (
        trips.where(period.contains(PICKUP))
        .groupBy(fast_to_date(PICKUP).alias("pickup_date"))
        .agg(F.count("*").alias("records"), affected_counts.alias("rows"))
        .select("pickup_date", "records", F.inline("rows"))
    )
    baseline_window = (
        Window.partitionBy("indicator")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-baseline_days, -1)
    )
    rate = F.col("affected") / F.col("records")
    baseline_rate = F.sum("affected").over(baseline_window) / F.sum("records").over(
        baseline_window
    )
    return daily_counts.select(
        "pickup_date",
        "indicator",
        "records",
        "affected",
        rate.alias("rate"),
        baseline_rate.alias("baseline_rate"),
        F.coalesce(rate > factor * baseline_rate, F.lit(False)).alias("alert"),
    )


def find_feed_gaps(
    trips: DataFrame, period: Period = PERIOD, threshold_seconds: int = 3 * 3600
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a vendor's consecutive pickups.

    Pickups are grouped into time buckets of that length. No such gap fits inside one bucket, so only each bucket's
    first and last pickup are needed, and the per-vendor sort scales with the period rather than the trip count.
    """
    pickup_epoch = epoch_seconds(PICKUP)
    time_buckets = (
        trips.where(period.contains(PICKUP) & F.isnotnull("VendorID"))
        .groupBy("VendorID", F.floor(pickup_epoch / threshold_seconds).alias("slot"))
        .agg(F.min(pickup_epoch).alias("first"), F.max(pickup_epoch).alias("last"))
        .withColumn(
            "previous",
            F.lag("last").over(Window.partitionBy("VendorID").orderBy("slot")),
        )
    )
    gap_seconds = F.col("first") - F.col("previous")
    return time_buckets.where(gap_seconds > threshold_seconds).select(
        "VendorID",
        from_epoch_seconds("previous").alias("gap_start"),
        from_epoch_seconds("first").alias("gap_end"),
        gap_seconds.alias("gap_seconds"),
    )


def compute_distribution_drift(
    valid_trips: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each month and the previous month for each measure."""
    keys = ["pickup_month", "measure"]
    unpivoted_df = valid_trips.select(pickup_month(), *measures).unpivot(
        "pickup_month", list(measures), "measure", "value"
    )

    def comparison_struct(
        month: Column, current_count: Column, previous_count: Column
    ) -> Column:
        return F.struct(
            month.alias("pickup_month"),
            current_count.alias("current"),
            previous_count.alias("previous"),
        )

    # Emit each month's counts twice: as "current" for that month and as "previous" for the following month.
    frequency = F.col("copies")
    zero = F.lit(0).cast("long")
    comparisons = F.array(
        comparison_struct(F.col("pickup_month"), frequency, zero),
        comparison_struct(add_one_month("pickup_month"), zero, frequency),
    )
    paired_counts = (
        value_counts(unpivoted_df, keys, "value")
        .select("measure", "value", F.inline(comparisons))
        .groupBy(*keys, "value")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
    cumulative_counts = with_running_totals(
        paired_counts, keys, "value", log_scale_bucket("value"), ["current", "previous"]
    )
    current_cdf, previous_cdf = (
        F.col(f"running_{s}") / F.col(f"total_{s}") for s in ("current", "previous")
    )
    return (
        cumulative_counts.where(
            (F.col("total_current") > 0) & (F.col("total_previous") > 0)
        )
        .groupBy(*keys)
        .agg(
            F.sum("current").alias("records"),
            F.sum("previous").alias("previous_records"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("drift"),
        )
    )


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily defect rates, with alerts for spikes relative to the previous seven days."""
    return compute_daily_alerts(read_trips(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in which a vendor reported no pickups."""
    return find_feed_gaps(read_trips(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of amount, distance and duration."""
    return compute_distribution_drift(filter_valid_trips(read_trips(spark, data_dir)))


DAILY_ALERTS_SQL = f"""
WITH {CURATION_SQL},
marked AS (
    SELECT pickup_date, unnest(['removed', 'null_passengers', 'negative_amount']) AS indicator,
        unnest([NOT is_kept, passenger_count IS NULL, total_amount < 0]) AS applies
    FROM judged WHERE in_period
),
daily AS (
    SELECT pickup_date, indicator, count(*) AS records, count(*) FILTER (applies) AS affected FROM marked GROUP BY ALL
)
SELECT *, affected / records AS rate, sum(affected) OVER week / sum(records) OVER week AS baseline_rate,
    (rate > 2 * baseline_rate) IS TRUE AS alert
FROM daily
WINDOW week AS (
    PARTITION BY indicator ORDER BY pickup_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""

FEED_GAPS_SQL = f"""
WITH {CURATION_SQL},
pickups AS (
    SELECT DISTINCT VendorID, date_trunc('second', tpep_pickup_datetime) AS gap_end
    FROM judged WHERE in_period AND VendorID IS NOT NULL
)
SELECT VendorID, lag(gap_end) OVER (PARTITION BY VendorID ORDER BY gap_end) AS gap_start, gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM pickups QUALIFY gap_seconds > 10800
"""

DISTRIBUTION_DRIFT_SQL = f"""
WITH {CURATION_SQL},
cells AS (SELECT pickup_month, unnest({list(MEASURE_COLUMNS)}) AS measure, unnest([{", ".join(MEASURE_COLUMNS)}]) AS value FROM kept),
sides AS (
    SELECT *, true AS is_later FROM cells WHERE NOT isnan(value)
    UNION ALL SELECT pickup_month + INTERVAL 1 MONTH, measure, value, false FROM cells WHERE NOT isnan(value)
),
shares AS (
    SELECT pickup_month, measure,
        count(*) FILTER (is_later) OVER pair AS records, count(*) FILTER (NOT is_later) OVER pair AS previous_records,
        count(*) FILTER (is_later) OVER up_to / records AS later_share,
        count(*) FILTER (NOT is_later) OVER up_to / previous_records AS earlier_share
    FROM sides
    WINDOW pair AS (PARTITION BY pickup_month, measure), up_to AS (PARTITION BY pickup_month, measure ORDER BY value)
)
SELECT pickup_month, measure, records, previous_records, max(abs(later_share - earlier_share)) AS drift
FROM shares WHERE records > 0 AND previous_records > 0 GROUP BY ALL
"""
