"""Suggest removal rules, flags and expectation thresholds from historical loads, and validate them on recent loads.

Candidates come from profiling the historical loads: outliers, rare codes, nulls, and records that lack several ride
signals (distance, duration, amount). The signals then determine the kind of suggestion, following the same principle
as the existing rules: remove records only if most of them aren't real rides, and flag the rest. Suggestions are never
applied automatically; a ``condition`` can be used as is in a filter or an ``Expectation``.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import holds, is_finite
from tripmill.functions.times import fast_to_date
from tripmill.operators.curation import filter_valid_trips
from tripmill.operators.joins import with_group_aggregates
from tripmill.operators.ranks import approx_quantiles
from tripmill.quality.evidence import anomaly_conditions
from tripmill.quality.expectations import EXPECTATIONS
from tripmill.schema import SOURCE_COLUMNS
from tripmill.session import coalesce_to_cluster_size
from tripmill.sources.datasets import read_trips

_RIDE_SIGNALS = {
    "moved": "trip_distance > 0",
    "lasted": "trip_duration_minutes >= 1",
    "billed": "total_amount <> 0",
}
_NUMERIC_MEASURES = {
    "amount": "total_amount",
    "distance": "trip_distance",
    "duration": "trip_duration_minutes",
    "speed": "try_divide(60 * trip_distance, trip_duration_minutes)",
}
_CATEGORICAL_COLUMNS = ("VendorID", "RatecodeID", "payment_type", "store_and_fwd_flag")

# A code is common if it occurs in at least 1 in N trips, which also caps the common codes per column at N.
_RARE_CODE_ONE_IN = 1000


class RuleCandidate(NamedTuple):
    """A SQL ``condition`` matching suspect trips. It may become a rule if ``is_defect``, otherwise only a threshold."""

    rule: str
    condition: str
    basis: str
    is_defect: bool = True


def suggest_rules(valid_trips: DataFrame, holdout_days: int = 30) -> DataFrame:
    """Return one row per suggestion, with its ``kind`` and supporting metrics.

    The last ``holdout_days`` of loads are held out, capped at half of the date range. ``ride_share`` is the share of
    matching historical trips with at least two ride signals, and ``known_share`` is the share with a known anomaly.
    ``suggested_limit`` is three standard deviations above the historical daily share, and ``holds`` indicates whether
    the holdout set stays within it.
    """
    trips = valid_trips.withColumn("load_date", fast_to_date("ingestion_timestamp"))
    min_date, max_date = trips.agg(F.min("load_date"), F.max("load_date")).first()
    cutoff_date = (
        max_date - timedelta(days=min(holdout_days, (max_date - min_date).days // 2))
        if max_date
        else date.max
    )
    trips = trips.withColumn("is_past", F.col("load_date") <= cutoff_date)
    past_trips = trips.where("is_past")
    candidates = [
        *_missing_signal_candidates(),
        *_outlier_candidates(past_trips),
        *_rare_code_candidates(past_trips),
        *_expectation_candidates(),
    ]

    candidate_table = pa.Table.from_pylist(
        [{"number": i, **candidate._asdict()} for i, candidate in enumerate(candidates)]
    )
    kind = (
        F.when(~F.col("is_defect") | (F.col("past_rows") == 0), "expectation")
        .when(F.col("ride_share") < 0.5, "removal")
        .otherwise("flag")
    )
    candidate_metrics = _evaluate_candidates(trips, candidates)
    return candidate_metrics.join(
        F.broadcast(valid_trips.sparkSession.createDataFrame(candidate_table)), "number"
    ).select(
        kind.alias("kind"), "rule", "condition", "basis", *candidate_metrics.columns[1:]
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules, flags and thresholds for the valid trips, each with supporting metrics and affected row counts."""
    return suggest_rules(filter_valid_trips(read_trips(spark, data_dir)))


def _missing_signal_candidates() -> Iterator[RuleCandidate]:
    for signal_pair in combinations(_RIDE_SIGNALS, 2):
        condition = " AND ".join(
            f"({_RIDE_SIGNALS[signal]}) IS NOT TRUE" for signal in signal_pair
        )
        yield RuleCandidate(
            "neither_{}_nor_{}".format(*signal_pair),
            condition,
            "Two of the three signs of a ride are missing",
        )


def _outlier_candidates(past_trips: DataFrame) -> Iterator[RuleCandidate]:
    """Yield outlier candidates from Tukey's outer fences, computed on a log scale because the measures are skewed."""
    measures = past_trips.select(
        *(F.expr(expr).alias(name) for name, expr in _NUMERIC_MEASURES.items())
    )
    positive_measures = measures.select(
        *(
            F.when(is_finite(name) & (F.col(name) > 0), F.col(name)).alias(name)
            for name in _NUMERIC_MEASURES
        )
    )
    quartiles_row = (
        coalesce_to_cluster_size(positive_measures)
        .agg(
            *(approx_quantiles(name, [0.25, 0.75], 0.005) for name in _NUMERIC_MEASURES)
        )
        .first()
    )
    for (name, expr), quartiles in zip(
        _NUMERIC_MEASURES.items(), quartiles_row, strict=True
    ):
        if not quartiles:
            continue
        basis = f"The middle half of past trips lies between {quartiles[0]:.3g} and {quartiles[1]:.3g}"
        if not 0 < (log_iqr := math.log(quartiles[1]) - math.log(quartiles[0])) < 10:
            outside_iqr = f"{expr} > 0 AND {expr} NOT BETWEEN {quartiles[0]:.17e} AND {quartiles[1]:.17e}"
            yield RuleCandidate(
                f"{name}_without_fences",
                outside_iqr,
                f"{basis}, which gives no usable fences",
                False,
            )
        else:
            fence_factor = math.exp(3 * log_iqr)
            lower_fence, upper_fence = (
                float(f"{fence:.2g}")
                for fence in (quartiles[0] / fence_factor, quartiles[1] * fence_factor)
            )
            yield RuleCandidate(
                f"{name}_too_low", f"{expr} > 0 AND {expr} < {lower_fence:g}", basis
            )
            yield RuleCandidate(f"{name}_too_high", f"{expr} > {upper_fence:g}", basis)


def _rare_code_candidates(past_trips: DataFrame) -> Iterator[RuleCandidate]:
    string_cols = [
        F.col(column).cast("string").alias(column) for column in _CATEGORICAL_COLUMNS
    ]
    codes = (
        past_trips.groupBy(*_CATEGORICAL_COLUMNS)
        .count()
        .unpivot("count", string_cols, "column", "code")
        .where(F.isnotnull("code"))
    )
    code_counts = codes.groupBy("column", "code").agg(F.sum("count").alias("trips"))
    is_common = F.col("trips") * _RARE_CODE_ONE_IN >= F.col("filled")
    common_codes = with_group_aggregates(
        code_counts, ["column"], filled=F.sum("trips")
    ).where(is_common)
    quoted_code = F.format_string("'%s'", F.regexp_replace("code", r"['\\]", r"\\$0"))
    for column, code_literals in sorted(
        common_codes.groupBy("column")
        .agg(F.sort_array(F.collect_list(quoted_code)))
        .collect()
    ):
        condition = f"CAST({column} AS STRING) NOT IN ({', '.join(code_literals)})"
        yield RuleCandidate(
            f"unusual_{column}",
            condition,
            f"No other code is on one past trip in {_RARE_CODE_ONE_IN}",
        )


def _expectation_candidates() -> Iterator[RuleCandidate]:
    existing_expectations = {
        expectation.fails_when: expectation
        for expectation in EXPECTATIONS
        if not expectation.all_rows
    }
    for condition, expectation in existing_expectations.items():
        yield RuleCandidate(
            expectation.name,
            condition,
            f"The limit in force is {expectation.allowed_share}",
            False,
        )
    for column in SOURCE_COLUMNS:
        if (condition := f"{column} IS NULL") not in existing_expectations:
            yield RuleCandidate(
                f"{column}_present",
                condition,
                "No limit on missing values is in force",
                False,
            )


def _evaluate_candidates(
    trips: DataFrame, candidates: Sequence[RuleCandidate]
) -> DataFrame:
    """Compute metrics in a single pass for each candidate that matches any trip, keyed by its index (``number``)."""
    matched_rows = F.col("rows")
    day_rows = F.col("day_rows")
    is_past = F.col("is_past")

    def sum_if(value: Column, condition: Column = is_past) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    is_ride = (
        sum(holds(F.expr(signal)).cast("int") for signal in _RIDE_SIGNALS.values()) >= 2
    )
    match_counts = F.array(
        *(F.count_if(F.expr(candidate.condition)) for candidate in candidates)
    )
    daily_counts = (
        trips.groupBy(
            "load_date",
            "is_past",
            is_ride.alias("ride"),
            F.greatest(*anomaly_conditions().values()).alias("known"),
        )
        .agg(F.count("*").alias("trips"), match_counts.alias("affected"))
        .select("*", F.posexplode("affected").alias("number", "rows"))
        .groupBy("number", "load_date", "is_past")
        .agg(
            F.sum("trips").alias("day_rows"),
            F.sum(matched_rows).alias("rows"),
            sum_if(matched_rows, F.col("ride")).alias("rides"),
            sum_if(matched_rows, F.col("known")).alias("known"),
        )
    )
    past_share = F.try_divide(sum_if(matched_rows), sum_if(day_rows))
    recent_share = F.try_divide(
        sum_if(matched_rows, ~is_past), sum_if(day_rows, ~is_past)
    )
    daily_variance = (
        F.try_divide(sum_if(matched_rows / day_rows * matched_rows), sum_if(day_rows))
        - past_share**2
    )
    threshold = F.least(
        F.floor((past_share + 3 * F.sqrt(F.abs(daily_variance))) * 1000 + 1) / 1000,
        F.lit(1.0),
    )
    candidate_metrics = daily_counts.groupBy("number").agg(
        sum_if(matched_rows).alias("past_rows"),
        past_share.alias("past_share"),
        F.try_divide(sum_if(F.col("rides")), sum_if(matched_rows)).alias("ride_share"),
        F.try_divide(sum_if(F.col("known")), sum_if(matched_rows)).alias("known_share"),
        threshold.alias("suggested_limit"),
        sum_if(matched_rows, ~is_past).alias("recent_rows"),
        recent_share.alias("recent_share"),
        (recent_share <= threshold).alias("holds"),
    )
    return candidate_metrics.where(F.col("past_rows") + F.col("recent_rows") > 0)
