"""Per-trip anomaly scores, used to find data quality issues that no existing rule covers.

Each trip is scored on several features, such as its vendor code, or its fare conditioned on distance and rate code.
Each feature has a histogram over all trips, and a trip's surprisal is the log ratio of the most frequent bin's count to
its own bin's count in the same context (based on Goldstein and Dengel's histogram-based outlier score, HBOS). A
recurring defect, such as a meter left on for a day, forms a dense bin of its own, so magnitude features also include
the distance from the median. The score is the L2 norm of the feature scores, so one extreme feature outweighs several
mildly unusual ones.

Issues that Silver already flags don't raise the score: a reversal is scored like its original charge, and a distance
of 0 is not scored. The first pass builds the histograms and the second scores the trips. Trips are not shuffled as long
as the histograms are small enough to broadcast.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import holds
from tripmill.functions.reshape import alias_columns
from tripmill.operators.curation import filter_valid_trips
from tripmill.operators.joins import broadcast_if_small, with_join_hint
from tripmill.quality.billing import billing_discrepancy
from tripmill.quality.evidence import anomaly_conditions
from tripmill.schema import JOURNEY_KEY, MEASURE_COLUMNS, ROUTE_KEY
from tripmill.session import coalesce_to_cluster_size, materialize
from tripmill.sources.datasets import read_table, read_trips

_NULL_SENTINEL = -(2**63)


class AnomalyFeature(NamedTuple):
    """A column to score (``judged``) and the context columns it is conditioned on (``given``).

    Low-cardinality codes get a higher ``weight``, since a rare code is more likely invalid than merely unusual.
    """

    judged: str
    given: Sequence[str] = ()
    is_size: bool = False
    weight: float = 1.0


ANOMALY_FEATURES = {
    "vendor": AnomalyFeature("vendor", weight=1.5),
    "rate": AnomalyFeature("rate", weight=1.5),
    "payment": AnomalyFeature("payment", weight=1.5),
    "origin": AnomalyFeature("origin"),
    "destination": AnomalyFeature("destination"),
    "route": AnomalyFeature("destination", ["origin"]),
    "time_of_day": AnomalyFeature("hour", ["weekday"]),
    "distance": AnomalyFeature("miles", ["origin", "destination"], is_size=True),
    "duration": AnomalyFeature("minutes", ["miles"], is_size=True),
    "fare": AnomalyFeature("fare", ["miles", "rate"], is_size=True),
    "tip": AnomalyFeature("tip", ["fare", "payment"]),
    "billing_gap": AnomalyFeature("gap", ["vendor"]),
    "miles": AnomalyFeature("miles"),
    "total": AnomalyFeature("total"),
}


def score_trips(valid_trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return each trip with its ``anomaly_score``, its highest-scoring feature, and a flag for known anomalies.

    If the ``zones`` lookup is given, a zone ID missing from it gets the surprisal of a code that occurs only once.
    """
    binned = valid_trips.withColumns(
        {
            name: F.coalesce(expr, F.lit(_NULL_SENTINEL))
            for name, expr in _discretized_features().items()
        }
    )
    context_keys = {
        name: F.xxhash64(F.lit(name), *feature.given)
        for name, feature in ANOMALY_FEATURES.items()
    }
    surprisals = _compute_surprisal(binned, context_keys)
    histogram_stats = {
        row.aspect: row
        for row in surprisals.groupBy("aspect")
        .agg(F.count("*"), F.sum("count"))
        .collect()
    }

    bin_keys = {
        f"{name}_cell": F.xxhash64(context_keys[name], feature.judged)
        for name, feature in ANOMALY_FEATURES.items()
    }
    has_known_anomaly = holds(F.greatest(*anomaly_conditions().values())).alias(
        "has_known_anomaly"
    )
    scored = _break_codegen_stage(
        binned.select(
            *JOURNEY_KEY, *MEASURE_COLUMNS, has_known_anomaly, *alias_columns(bin_keys)
        )
    )
    for index, name in enumerate(ANOMALY_FEATURES):
        histogram = (
            surprisals.where(F.col("aspect") == index)
            .select("cell", "surprise")
            .toDF(f"{name}_cell", name)
        )
        scored = scored.join(
            with_join_hint(
                histogram, histogram_stats[index][1] if histogram_stats else 0
            ),
            f"{name}_cell",
            "left",
        )
    feature_scores = {
        name: F.col(name) * feature.weight for name, feature in ANOMALY_FEATURES.items()
    }
    feature_scores |= {
        name: F.when(F.col("trip_distance") == 0, 0.0).otherwise(feature_scores[name])
        for name in ("distance", "miles")
    }
    if zones is not None and histogram_stats:
        zone_ids = broadcast_if_small(zones.select("location_id").distinct())
        for zone_col in ROUTE_KEY:
            scored = scored.join(
                zone_ids.toDF(f"listed_{zone_col}"),
                F.col(zone_col) == F.col(f"listed_{zone_col}"),
                "left",
            )
        has_unknown_zone = F.greatest(
            *(
                F.isnotnull(zone_col) & F.isnull(f"listed_{zone_col}")
                for zone_col in ROUTE_KEY
            )
        )
        feature_scores["unknown_zone"] = has_unknown_zone.cast("double") * math.log(
            histogram_stats[0][2]
        )

    top_feature = F.coalesce(
        *(F.when(F.col(name) == F.col("largest"), name) for name in feature_scores)
    )
    score = F.sqrt(sum(F.col(name) * F.col(name) for name in feature_scores))
    weighted = scored.withColumns(feature_scores).withColumn(
        "largest", F.greatest(*feature_scores)
    )
    score_columns = alias_columns(
        {"anomaly_score": score, "oddest_aspect": top_feature}
    )
    return weighted.select(
        *JOURNEY_KEY, *MEASURE_COLUMNS, *score_columns, "has_known_anomaly"
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every valid trip. High scores without a known anomaly are worth investigating.

    Uses the zone lookup table in ``data_dir`` if it exists.
    """
    try:
        zones = read_table(spark, data_dir, "taxi_zones")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        zones = None
    return score_trips(filter_valid_trips(read_trips(spark, data_dir)), zones)


def _discretized_features() -> dict[str, Column]:
    """Return categorical features as is, and numeric features in signed log-scale bins about 40% wide.

    Values near zero share a single central bin.
    """
    categorical = {
        "hour": F.col("pickup_hour"),
        "weekday": F.weekday("pickup_date"),
        "origin": F.col("PULocationID"),
        "destination": F.col("DOLocationID"),
        "vendor": F.col("VendorID"),
        "rate": F.col("RatecodeID"),
        "payment": F.col("payment_type"),
    }
    sign = F.when(F.col("total_amount") < 0, -1).otherwise(1)
    numeric = {
        "miles": 4 * F.col("trip_distance"),
        "minutes": F.col("trip_duration_minutes"),
        "fare": sign * F.col("fare_amount"),
        "tip": sign * F.col("tip_amount"),
        "total": F.abs("total_amount"),
        "gap": sign * billing_discrepancy(),
    }
    bins = {
        name: F.rint(3 * F.signum(value) * F.log1p(4 * F.abs(value)))
        for name, value in numeric.items()
    }
    return {
        name: value.try_cast("long") for name, value in (categorical | bins).items()
    }


def _compute_surprisal(binned: DataFrame, context_keys: dict[str, Column]) -> DataFrame:
    """Return the ``count`` and surprisal (``surprise``) of each feature's non-empty histogram bins."""
    bins = [
        {"given": context_keys[name], "value": F.col(feature.judged)}
        for name, feature in ANOMALY_FEATURES.items()
    ]
    counts = (
        coalesce_to_cluster_size(
            binned.select(
                F.array(*(F.struct(*alias_columns(fields)) for fields in bins)).alias(
                    "cells"
                )
            )
        )
        .select(F.posexplode("cells").alias("aspect", "cell"))
        .groupBy("aspect", "cell.given", "cell.value")
        .count()
    )

    context_window = Window.partitionBy("aspect", "given")
    trip_count = F.col("count")
    value = F.nullif("value", F.lit(_NULL_SENTINEL)).cast("double")
    non_null_count = F.sum(F.when(value.isNotNull(), trip_count))
    cdf = counts.withColumn(
        "share_so_far",
        non_null_count.over(context_window.orderBy("value"))
        / non_null_count.over(context_window),
    )
    q1, median, q3 = (
        F.min(F.when(F.col("share_so_far") >= n / 4, value)).over(context_window)
        for n in (1, 2, 3)
    )
    # Surprisal at this distance from the median, under a Laplace distribution whose IQR spans the same bins.
    distance_penalty = F.abs(value - median) / (q3 - q1 + 1) * math.log(4)
    is_magnitude = F.col("aspect").isin(
        [
            index
            for index, feature in enumerate(ANOMALY_FEATURES.values())
            if feature.is_size
        ]
    )
    surprisal = F.log(F.max(trip_count).over(context_window) / trip_count) + F.coalesce(
        F.when(is_magnitude, distance_penalty), F.lit(0.0)
    )
    bin_key = F.xxhash64("given", "value").alias("cell")
    return materialize(
        cdf.select("aspect", bin_key, trip_count, surprisal.alias("surprise"))
    )


def _break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without reducing the number of partitions.

    Fusing the binning and the lookups would generate a method that is too large to compile.
    """
    return df.coalesce(2**31 - 1)
