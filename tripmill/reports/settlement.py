"""Reports on how late-arriving trips, duplicates and refunds affect the published monthly mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.functions.reshape import labeled_struct_array
from tripmill.functions.times import fast_to_date, pickup_month
from tripmill.operators.curation import CURATION_SQL, filter_valid_trips
from tripmill.schema import JOURNEY_KEY, SOURCE_COLUMNS
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips

SETTLEMENT_LAG_DAYS = (0, 1, 3, 7, 14, 30)


def compute_as_of_metrics(
    silver_df: DataFrame, waiting_days: Sequence[int] = SETTLEMENT_LAG_DAYS
) -> DataFrame:
    """Compute each month's trip count and mean total amount as of N days after month end, for N in ``waiting_days``.

    Each cutoff includes trips ingested through the end of that day. ``later_change`` is the change in the mean caused
    by trips ingested after the cutoff.
    """
    ingestion_lag = F.datediff(
        fast_to_date("ingestion_timestamp"), F.last_day("pickup_date")
    ).alias("waited")
    totals_by_lag_df = silver_df.groupBy(pickup_month(), ingestion_lag).agg(
        F.count("*").alias("trips"),
        F.count("total_amount").alias("amounts"),
        F.sum("total_amount").alias("takings"),
    )

    def build_metrics(days: int) -> dict[str, Column]:
        trip_count, amount_count, revenue = (
            F.sum(F.when(F.col("waited") <= days, F.col(name)).otherwise(0))
            for name in ("trips", "amounts", "takings")
        )
        mean = F.try_divide(revenue, amount_count)
        return {
            "known_trips": trip_count,
            "known_share": trip_count / F.sum("trips"),
            "avg_total_amount": mean,
            "later_change": F.try_divide(F.sum("takings"), F.sum("amounts")) - mean,
        }

    metrics = labeled_struct_array(
        "days_after_month", {days: build_metrics(days) for days in waiting_days}
    )
    return (
        totals_by_lag_df.groupBy("pickup_month")
        .agg(metrics.alias("rows"))
        .select("pickup_month", F.inline("rows"))
    )


def compute_net_means(trips_df: DataFrame, period: Period = PERIOD) -> DataFrame:
    """Compute monthly valid trip counts and mean finite totals, as published and net of duplicates and reversals.

    Records are deduplicated first. Each reversal is then dropped along with the charge it cancels, which reduces the
    trip count but not the revenue. Duplicates are pre-aggregated map-side, so a hot key does not cause task skew.
    """
    finite_total = F.when(is_finite("total_amount"), F.col("total_amount"))
    copy_count = F.col("count")
    charges_df = (
        filter_valid_trips(trips_df, period)
        .groupBy(pickup_month(), *SOURCE_COLUMNS)
        .count()
        .groupBy("pickup_month", *JOURNEY_KEY, F.abs("total_amount"))
        .agg(
            F.sum(copy_count).alias("trips"),
            F.sum(F.when(finite_total.isNotNull(), copy_count)).alias("amounts"),
            F.sum(copy_count * finite_total).alias("takings"),
            F.count("*").alias("records"),
            F.count(finite_total).alias("distinct_amounts"),
            F.sum(finite_total).alias("distinct_takings"),
            F.least(F.count_if(finite_total < 0), F.count_if(finite_total > 0)).alias(
                "pairs"
            ),
        )
    )
    cancelled_count = 2 * F.sum("pairs")
    return charges_df.groupBy("pickup_month").agg(
        F.sum("trips").alias("total_trips"),
        F.try_divide(F.sum("takings"), F.sum("amounts")).alias("avg_total_amount"),
        (F.sum("trips") - F.sum("records")).alias("resent_copies"),
        F.sum("pairs").alias("cancelled_charges"),
        (F.sum("records") - cancelled_count).alias("net_trips"),
        F.try_divide(
            F.sum("distinct_takings"), F.sum("distinct_amounts") - cancelled_count
        ).alias("net_avg_total_amount"),
    )


def monthly_amount_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's completeness in the days after month end, to show when its metrics can be considered final."""
    return compute_as_of_metrics(filter_valid_trips(read_trips(spark, data_dir)))


def net_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly mean total amount net of duplicates and cancelled charges, alongside the published mean."""
    return compute_net_means(read_trips(spark, data_dir))


AS_OF_METRICS_SQL = f"""
WITH {CURATION_SQL},
tried AS (SELECT *, unnest({list(SETTLEMENT_LAG_DAYS)}) AS days_after_month FROM kept),
timed AS (
    SELECT *, ingestion_timestamp < pickup_month + INTERVAL 1 MONTH + to_days(days_after_month) AS is_known FROM tried
)
SELECT pickup_month, days_after_month, count(*) FILTER (is_known) AS known_trips, known_trips / count(*) AS known_share,
    avg(total_amount) FILTER (is_known) AS avg_total_amount, avg(total_amount) - avg_total_amount AS later_change
FROM timed GROUP BY pickup_month, days_after_month
"""

NET_MEANS_SQL = f"""
WITH {CURATION_SQL},
billed AS (SELECT pickup_month, {", ".join(SOURCE_COLUMNS)}, if(isfinite(total_amount), total_amount, NULL) AS total
    FROM kept),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(JOURNEY_KEY)}, total) AS place,
        least(count(*) FILTER (total < 0) OVER charge, count(*) FILTER (total > 0) OVER charge) AS pairs
    FROM (SELECT DISTINCT * FROM billed) WINDOW charge AS (PARTITION BY {", ".join(JOURNEY_KEY)}, abs(total))
),
published AS (SELECT pickup_month, count(*) AS total_trips, avg(total) AS avg_total_amount FROM billed GROUP BY ALL)
SELECT pickup_month, total_trips, avg_total_amount, total_trips - count(*) AS resent_copies,
    count(*) FILTER (place <= pairs AND total > 0) AS cancelled_charges,
    count(*) FILTER (place > pairs) AS net_trips, avg(total) FILTER (place > pairs) AS net_avg_total_amount
FROM ranked JOIN published USING (pickup_month) GROUP BY pickup_month, total_trips, avg_total_amount
"""
