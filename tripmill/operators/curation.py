"""Bronze-to-Silver curation: filter out invalid trips and flag suspicious ones.

Missing passenger counts, negative totals and zero distances mostly come from real rides, refunds and disputes.
Dropping them would bias every metric, so they are retained with quality flags that consumers can filter on.
"""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.numbers import holds, is_number
from tripmill.functions.reshape import alias_columns
from tripmill.functions.times import fast_to_date, duration_seconds, run_timestamp
from tripmill.operators.ranks import approx_quantiles, exact_quantile
from tripmill.schema import DISPUTE_PAYMENT_TYPE, DROPOFF, PICKUP
from tripmill.session import coalesce_to_cluster_size
from tripmill.settings import OUTLIER_RULE, PERIOD, OutlierRule, Period

PHANTOM_SECONDS = 60

# Silver's trip columns, which precede the flag and lineage columns. Downstream consumers depend on the first five.
SILVER_TRIP_COLUMNS = (
    "VendorID",
    "passenger_count",
    "total_amount",
    PICKUP,
    DROPOFF,
    "pickup_date",
    "pickup_hour",
    "trip_duration_minutes",
    "payment_type",
    "trip_distance",
)


def removal_rules(
    period: Period = PERIOD, phantom_seconds: int = PHANTOM_SECONDS
) -> dict[str, Column]:
    """Return the predicates a valid trip must satisfy, keyed by rule name.

    The filter and all reports on it share this definition. The ``phantom`` rule rejects records shorter than
    ``phantom_seconds`` (one minute by default) with a zero or null distance.
    """
    return {
        "period": period.contains(PICKUP),
        "duration": duration_seconds() > 0,
        "phantom": (duration_seconds() >= phantom_seconds)
        | (F.col("trip_distance") != 0),
    }


def quality_flags(outlier_threshold: Column | float | None) -> dict[str, Column]:
    """Return Silver's quality flags. The two passenger flags are never null; the others propagate null inputs."""
    passenger_count = F.col("passenger_count")
    total_amount = F.col("total_amount")
    return {
        "has_passenger_information": passenger_count.isNotNull(),
        "has_valid_passenger_count": holds(passenger_count > 0),
        "has_negative_amount": total_amount < 0,
        "is_disputed_trip": F.col("payment_type") == DISPUTE_PAYMENT_TYPE,
        "has_valid_distance": F.col("trip_distance") > 0,
        "is_total_amount_outlier": is_outlier(outlier_threshold),
    }


def is_outlier(threshold: Column | float | None) -> Column:
    return F.col("total_amount") > F.lit(threshold).cast("double")


def combine_with_and(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def passes_removal_rules(period: Period = PERIOD) -> Column:
    """Return whether a trip passes every removal rule. The result is never null."""
    return holds(combine_with_and(removal_rules(period).values()))


def with_trip_times(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "pickup_date": fast_to_date(PICKUP),
            "pickup_hour": F.hour(PICKUP),
            "trip_duration_minutes": duration_seconds() / 60,
        }
    )


def filter_valid_trips(trips: DataFrame, period: Period = PERIOD) -> DataFrame:
    """Return the trips that pass every removal rule, with all input columns plus pickup date, hour and duration."""
    return with_trip_times(
        trips.where(combine_with_and(removal_rules(period).values()))
    )


def outlier_threshold(
    valid_trips: DataFrame, rule: OutlierRule = OUTLIER_RULE
) -> DataFrame:
    """Return one row with the count of numeric totals (``amounts``) and the upper outlier ``threshold``.

    The threshold is null if there are no numeric totals.
    """
    if rule.rank_error == 0:
        return exact_quantile(valid_trips, [], "total_amount", rule.quantile).toDF(
            "amounts", "threshold"
        )
    return coalesce_to_cluster_size(valid_trips).agg(
        F.count_if(is_number("total_amount")).alias("amounts"),
        approx_quantiles("total_amount", rule.quantile, rule.rank_error).alias(
            "threshold"
        ),
    )


def to_silver(
    valid_trips: DataFrame,
    threshold: Column | float | None,
    updated_at: datetime | None = None,
) -> DataFrame:
    """Project valid trips to the Silver schema using the given outlier threshold. Supports streaming DataFrames."""
    return valid_trips.select(
        *SILVER_TRIP_COLUMNS,
        *alias_columns(quality_flags(threshold)),
        "source_file",
        "ingestion_timestamp",
        run_timestamp(updated_at).alias("updated_at"),
    )


def build_silver(
    bronze: DataFrame, period: Period = PERIOD, outlier_rule: OutlierRule = OUTLIER_RULE
) -> DataFrame:
    """Build Silver as a single query plan.

    The threshold is a scalar subquery, so it is only computed if the query uses the outlier flag.
    """
    valid_trips = filter_valid_trips(bronze, period)
    return to_silver(
        valid_trips,
        outlier_threshold(valid_trips, outlier_rule).select("threshold").scalar(),
    )


def curation_sql(source: str = "trips", period: Period = PERIOD) -> str:
    """Return the DuckDB CTEs ``judged`` (all trips with each rule's result) and ``kept`` (valid trips only)."""
    return f"""
judged AS (
    SELECT *,
        tpep_pickup_datetime::DATE AS pickup_date,
        hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
        date_trunc('month', tpep_pickup_datetime)::TIMESTAMP AS pickup_month,
        date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS seconds,
        seconds / 60 AS trip_duration_minutes,
        (tpep_pickup_datetime >= '{period.start}' AND tpep_pickup_datetime < '{period.end}') IS TRUE AS in_period,
        (seconds > 0) IS TRUE AS has_duration,
        (seconds >= 60 OR trip_distance <> 0) IS TRUE AS no_phantom,
        in_period AND has_duration AND no_phantom AS is_kept
    FROM {source}
),
kept AS (SELECT * FROM judged WHERE is_kept)"""


CURATION_SQL = curation_sql()

# DuckDB query for Silver. Excludes the outlier flag, whose threshold is approximate, and the run timestamp.
SILVER_SQL = f"""
WITH {CURATION_SQL}
SELECT {", ".join(SILVER_TRIP_COLUMNS)},
    passenger_count IS NOT NULL AS has_passenger_information,
    (passenger_count > 0) IS TRUE AS has_valid_passenger_count,
    total_amount < 0 AS has_negative_amount,
    payment_type = 4 AS is_disputed_trip,
    trip_distance > 0 AS has_valid_distance,
    source_file, ingestion_timestamp
FROM kept
"""
