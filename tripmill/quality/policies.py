"""Impact analysis of the current removal rules and stricter alternatives: trips removed and bias in the monthly metric."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import holds, percentage, rounded_sql
from tripmill.functions.reshape import labeled_struct_array
from tripmill.functions.times import pickup_month
from tripmill.operators.curation import (
    CURATION_SQL,
    combine_with_and,
    passes_removal_rules,
    filter_valid_trips,
    removal_rules,
)
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips

PHANTOM_CUTOFFS = (1, 10, 30, 60, 120, 300, 600)


def blanket_filters() -> dict[str, Column]:
    """Return the naive filters that would drop every anomalous trip instead of flagging it."""
    return {
        "no_negative": F.col("total_amount") >= 0,
        "valid_passengers": F.col("passenger_count") > 0,
        "valid_distance": F.col("trip_distance") > 0,
    }


def cleaning_policies(period: Period = PERIOD) -> dict[str, Column]:
    """Return each policy's keep condition: the current removal rules, without and with the blanket filters."""
    return {
        "evidence": passes_removal_rules(period),
        "blanket": passes_removal_rules(period)
        & combine_with_and(blanket_filters().values()),
    }


def count_rejections_by_rule(
    trips: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Count the trips that fail each rule, and those that fail only that rule."""
    rule_results = trips.select(
        *(holds(rule).alias(name) for name, rule in rules.items())
    )

    def rejection_aggs(name: str) -> dict[str, Column]:
        passes_others = combine_with_and(
            F.col(other) for other in rules if other != name
        )
        return {
            "rejected_rows": F.count_if(~F.col(name)),
            "only_this_rule": F.count_if(~F.col(name) & passes_others),
        }

    rule_stats = labeled_struct_array(
        "rule", {name: rejection_aggs(name) for name in rules}
    )
    return rule_results.agg(rule_stats.alias("rows")).select(F.inline("rows"))


def count_removals_by_policy(
    trips: DataFrame, policies: Mapping[str, Column]
) -> DataFrame:
    """Return the number and percentage of trips that each policy would remove."""

    def removal_aggs(keep_condition: Column) -> dict[str, Column]:
        removed_count = F.count("*") - F.count_if(keep_condition)
        return {
            "removed_records": removed_count,
            "removed_percentage": percentage(removed_count, F.count("*")),
        }

    policy_stats = labeled_struct_array(
        "policy",
        {
            name: removal_aggs(keep_condition)
            for name, keep_condition in policies.items()
        },
    )
    return trips.agg(policy_stats.alias("rows")).select(F.inline("rows"))


def compute_metric_bias(valid_trips: DataFrame) -> DataFrame:
    """Compare the monthly mean total under each blanket filter, and all of them combined, with the unfiltered mean."""
    policies = {
        "evidence": F.lit(True),
        **blanket_filters(),
        "blanket": combine_with_and(blanket_filters().values()),
    }

    def bias_aggs(keep_condition: Column) -> dict[str, Column]:
        filtered_mean = F.avg(F.when(keep_condition, F.col("total_amount")))
        return {
            "total_trips": F.count_if(keep_condition),
            "avg_total_amount": filtered_mean,
            "bias_ratio": F.try_divide(filtered_mean, F.avg("total_amount")),
        }

    policy_stats = labeled_struct_array(
        "policy",
        {name: bias_aggs(keep_condition) for name, keep_condition in policies.items()},
    )
    return (
        valid_trips.groupBy(pickup_month())
        .agg(policy_stats.alias("rows"))
        .select("pickup_month", F.inline("rows"))
    )


def count_removals_by_cutoff(
    trips: DataFrame, period: Period = PERIOD, cutoffs: Sequence[int] = PHANTOM_CUTOFFS
) -> DataFrame:
    """Count the trips that the phantom rule would remove at each duration cutoff, and average the remaining totals.

    Only trips that pass the other rules are included. A cutoff is robust if nearby cutoffs give similar results.
    """
    total = F.col("total_amount")
    rules = removal_rules(period)

    def cutoff_aggs(seconds: int) -> dict[str, Column]:
        passes_rule = holds(removal_rules(period, seconds)["phantom"])
        return {
            "removed_records": F.count_if(~passes_rule),
            "removed_paid_records": F.count_if(~passes_rule & (total > 0)),
            "kept_records": F.count_if(passes_rule),
            "avg_total_amount": F.avg(F.when(passes_rule, total)),
        }

    cutoff_stats = labeled_struct_array(
        "cutoff_seconds", {seconds: cutoff_aggs(seconds) for seconds in cutoffs}
    )
    return (
        trips.where(rules["period"] & rules["duration"])
        .agg(cutoff_stats.alias("rows"))
        .select(F.inline("rows"))
    )


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips rejected by each removal rule, and those rejected by that rule alone."""
    return count_rejections_by_rule(read_trips(spark, data_dir), removal_rules())


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of trips removed by the current rules with the share removed once blanket filters are added."""
    return count_removals_by_policy(read_trips(spark, data_dir), cleaning_policies())


def policy_metric_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the monthly mean total would change if flagged trips were removed."""
    return compute_metric_bias(filter_valid_trips(read_trips(spark, data_dir)))


def phantom_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sensitivity analysis on the phantom rule's one-minute cutoff for zero-distance trips."""
    return count_removals_by_cutoff(read_trips(spark, data_dir))


REJECTIONS_BY_RULE_SQL = f"""
WITH {CURATION_SQL}
SELECT 'period' AS rule, count(*) AS rejected_rows, count(*) FILTER (has_duration AND no_phantom) AS only_this_rule
FROM judged WHERE NOT in_period
UNION ALL SELECT 'duration', count(*), count(*) FILTER (in_period AND no_phantom) FROM judged WHERE NOT has_duration
UNION ALL SELECT 'phantom', count(*), count(*) FILTER (in_period AND has_duration) FROM judged WHERE NOT no_phantom
"""

REMOVALS_BY_POLICY_SQL = f"""
WITH {CURATION_SQL},
retained (policy, trips, retained) AS (
    SELECT 'evidence', count(*), count(*) FILTER (is_kept) FROM judged
    UNION ALL
    SELECT 'blanket', count(*),
        count(*) FILTER (is_kept AND trip_distance > 0 AND passenger_count > 0 AND total_amount >= 0)
    FROM judged
)
SELECT policy, trips - retained AS removed_records,
    {rounded_sql("100 * removed_records / nullif(trips, 0)")} AS removed_percentage
FROM retained
"""

METRIC_BIAS_SQL = f"""
WITH {CURATION_SQL},
choices AS (
    SELECT pickup_month, total_amount,
        unnest(['evidence', 'no_negative', 'valid_passengers', 'valid_distance', 'blanket']) AS policy,
        unnest([
            true, total_amount >= 0, passenger_count > 0, trip_distance > 0,
            total_amount >= 0 AND passenger_count > 0 AND trip_distance > 0
        ]) AS chosen
    FROM kept
)
SELECT pickup_month, policy, count(*) FILTER (chosen) AS total_trips,
    avg(total_amount) FILTER (chosen) AS avg_total_amount,
    avg_total_amount / nullif(avg(total_amount), 0) AS bias_ratio
FROM choices GROUP BY pickup_month, policy
"""

REMOVALS_BY_CUTOFF_SQL = f"""
WITH {CURATION_SQL},
cutoffs AS (SELECT unnest({list(PHANTOM_CUTOFFS)}) AS cutoff_seconds),
tried AS (SELECT *, unnest({list(PHANTOM_CUTOFFS)}) AS cutoff_seconds FROM judged WHERE in_period AND has_duration),
verdicts AS (SELECT *, seconds < cutoff_seconds AND coalesce(trip_distance, 0) = 0 AS goes FROM tried)
SELECT cutoff_seconds, count(*) FILTER (goes) AS removed_records,
    count(*) FILTER (goes AND total_amount > 0) AS removed_paid_records,
    count(*) FILTER (NOT goes) AS kept_records, avg(total_amount) FILTER (NOT goes) AS avg_total_amount
FROM cutoffs LEFT JOIN verdicts USING (cutoff_seconds) GROUP BY cutoff_seconds
"""
