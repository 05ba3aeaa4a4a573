"""Profiles that justify flagging anomalous trips instead of removing them: their sources and their plausibility.

All profiles read raw, uncurated trips.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_number
from tripmill.functions.reshape import labeled_struct_array
from tripmill.functions.times import duration_seconds
from tripmill.operators.curation import CURATION_SQL, PHANTOM_SECONDS, with_trip_times
from tripmill.operators.joins import with_group_aggregates
from tripmill.operators.ranks import approx_quantiles
from tripmill.schema import MEASURE_COLUMNS, PAYMENT_LABELS
from tripmill.session import coalesce_to_cluster_size
from tripmill.sources.datasets import read_trips

ATTRIBUTES = ("VendorID", "payment_type", "PULocationID", "pickup_hour")


def anomaly_conditions() -> dict[str, Column]:
    """Return the condition for each anomaly type, in descending order of severity."""
    return {
        "negative_amount": F.col("total_amount") < 0,
        "zero_distance": F.col("trip_distance") == 0,
        "null_passengers": F.col("passenger_count").isNull(),
        "zero_passengers": F.col("passenger_count") == 0,
    }


def count_anomalies_by(
    trips: DataFrame, anomaly: str, *keys: Column | str
) -> DataFrame:
    """Count the ``records`` with the given anomaly, grouped by ``keys``."""
    return (
        trips.where(anomaly_conditions()[anomaly])
        .groupBy(*keys)
        .agg(F.count("*").alias("records"))
    )


def count_null_passenger_trips(trips: DataFrame) -> DataFrame:
    """Count trips with a null passenger count by payment type and vendor, and add the overall total."""
    counts = count_anomalies_by(trips, "null_passengers", "payment_type", "VendorID")
    return counts.withColumn("all_records", F.sum("records").over(Window.partitionBy()))


def compute_null_passenger_quantiles(
    trips: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the approximate p50 and p75 of amount, distance and duration for trips with a null passenger count."""

    def quantile_aggs(measure: str) -> dict[str, Column]:
        quantiles = approx_quantiles(measure, [0.5, 0.75], relative_error)
        return {
            "records": F.count_if(is_number(measure)),
            "p50": quantiles[0],
            "p75": quantiles[1],
        }

    null_passenger_trips = with_trip_times(
        trips.where(anomaly_conditions()["null_passengers"])
    )
    measure_stats = labeled_struct_array(
        "measure", {measure: quantile_aggs(measure) for measure in MEASURE_COLUMNS}
    )
    return (
        coalesce_to_cluster_size(null_passenger_trips)
        .agg(measure_stats.alias("rows"))
        .select(F.inline("rows"))
    )


def get_most_negative_totals(trips: DataFrame, num_rows: int = 4) -> DataFrame:
    """Return the most negative totals, with their fare and payment type."""
    columns = ("total_amount", "fare_amount", "payment_type")
    return (
        trips.where(anomaly_conditions()["negative_amount"])
        .select(*columns)
        .orderBy(*columns)
        .limit(num_rows)
    )


def count_negative_totals_by_payment(
    trips: DataFrame, labels: Mapping[int, str] = PAYMENT_LABELS
) -> DataFrame:
    """Count negative totals by payment type, most frequent first.

    If disputes dominate, the negative totals are billing adjustments rather than data errors.
    """
    lookup = F.map_from_arrays(
        F.lit(list(labels)).cast("array<bigint>"), F.lit(list(labels.values()))
    )
    counts = count_anomalies_by(trips, "negative_amount", "payment_type")
    label = F.try_element_at(lookup, "payment_type").alias("label")
    return counts.select("payment_type", label, "records").orderBy(
        F.desc("records"), "payment_type"
    )


def profile_zero_distance_trips(trips: DataFrame) -> DataFrame:
    """Count zero-distance trips by whether they lasted at least a minute and whether they have a positive total."""
    has_real_duration = (duration_seconds() >= PHANTOM_SECONDS).alias(
        "has_real_duration"
    )
    return count_anomalies_by(
        trips,
        "zero_distance",
        has_real_duration,
        (F.col("total_amount") > 0).alias("has_payment"),
    )


def compute_anomaly_concentration(
    trips: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the coverage and lift of each anomaly for each value of each integer-coded attribute.

    ``coverage`` is the value's share of all affected trips. ``lift`` is the anomaly rate for that value divided by
    the overall anomaly rate.
    """
    attribute_values = labeled_struct_array(
        "attribute",
        {name: {"attribute_value": F.col(name).cast("long")} for name in attributes},
    )
    affected_counts = labeled_struct_array(
        "anomaly",
        {name: {"affected": F.count_if(name)} for name in anomaly_conditions()},
    )
    counts = (
        with_trip_times(trips)
        .withColumns(anomaly_conditions())
        .select(F.inline(attribute_values), *anomaly_conditions())
        .groupBy("attribute", "attribute_value")
        .agg(F.count("*").alias("records"), affected_counts.alias("affected"))
        .select("attribute", "attribute_value", "records", F.inline("affected"))
    )
    total_aggs = {"all_affected": F.sum("affected"), "all_records": F.sum("records")}
    counts_with_totals = with_group_aggregates(
        counts, ["anomaly", "attribute"], **total_aggs
    )
    overall_rate = F.col("all_affected") / F.col("all_records")
    return counts_with_totals.where(F.col("affected") > 0).select(
        "anomaly",
        "attribute",
        "attribute_value",
        "records",
        "affected",
        (F.col("affected") / F.col("all_affected")).alias("coverage"),
        (F.col("affected") / F.col("records") / overall_rate).alias("lift"),
    )


def null_passenger_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with a null passenger count by payment type and vendor."""
    return count_null_passenger_trips(read_trips(spark, data_dir))


def null_passenger_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50 and p75 of amount, distance and duration for trips with a null passenger count."""
    return compute_null_passenger_quantiles(read_trips(spark, data_dir))


def negative_amount_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four trips with the most negative totals."""
    return get_most_negative_totals(read_trips(spark, data_dir))


def negative_amount_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative totals by payment type, with payment type labels."""
    return count_negative_totals_by_payment(read_trips(spark, data_dir))


def zero_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-distance trips by whether they have a plausible duration and a payment."""
    return profile_zero_distance_trips(read_trips(spark, data_dir))


def anomaly_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each anomaly type is concentrated by vendor, payment type, pickup zone and hour."""
    return compute_anomaly_concentration(read_trips(spark, data_dir))


NULL_PASSENGER_BREAKDOWN_SQL = """
SELECT payment_type, VendorID, count(*) AS records, (sum(count(*)) OVER ())::BIGINT AS all_records
FROM trips WHERE passenger_count IS NULL GROUP BY payment_type, VendorID
"""

MOST_NEGATIVE_TOTALS_SQL = """
SELECT total_amount, fare_amount, payment_type FROM trips WHERE total_amount < 0 ORDER BY ALL NULLS FIRST LIMIT 4
"""

NEGATIVE_TOTALS_BY_PAYMENT_SQL = """
SELECT payment_type,
    CASE payment_type WHEN 0 THEN 'Flex Fare' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' END
        AS label,
    count(*) AS records
FROM trips WHERE total_amount < 0 GROUP BY payment_type ORDER BY records DESC
"""

ZERO_DISTANCE_PROFILE_SQL = f"""
WITH {CURATION_SQL}
SELECT seconds >= 60 AS has_real_duration, total_amount > 0 AS has_payment, count(*) AS records
FROM judged WHERE trip_distance = 0 GROUP BY ALL
"""

ANOMALY_CONCENTRATION_SQL = f"""
WITH {CURATION_SQL},
marked AS (
    SELECT *, unnest(['negative_amount', 'zero_distance', 'null_passengers', 'zero_passengers']) AS anomaly,
        unnest([total_amount < 0, trip_distance = 0, passenger_count IS NULL, passenger_count = 0]) AS applies
    FROM judged
),
valued AS (
    SELECT anomaly, applies, unnest(['VendorID', 'payment_type', 'PULocationID', 'pickup_hour']) AS attribute,
        unnest([VendorID, payment_type, PULocationID, pickup_hour]) AS attribute_value
    FROM marked
),
counts AS (
    SELECT anomaly, attribute, attribute_value, count(*) AS records, count(*) FILTER (applies) AS affected
    FROM valued GROUP BY ALL
)
SELECT *, affected / sum(affected) OVER kind AS coverage,
    affected / records / (sum(affected) OVER kind / sum(records) OVER kind) AS lift
FROM counts WINDOW kind AS (PARTITION BY anomaly, attribute) QUALIFY affected > 0
"""
