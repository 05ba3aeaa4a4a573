"""Pass/fail data quality expectations. No rows are dropped: results are stored and the caller handles failures."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.reshape import labeled_struct_array
from tripmill.functions.times import run_timestamp
from tripmill.lakehouse import Lakehouse
from tripmill.operators.curation import (
    CURATION_SQL,
    passes_removal_rules,
    with_trip_times,
)
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips


@dataclass(frozen=True)
class Expectation:
    """A check that passes if at most ``allowed_share`` of the checked trips match the SQL condition ``fails_when``.

    The condition can reference Bronze columns, the pickup date, hour and duration, and ``is_kept``. Only trips that
    pass the removal rules are checked, unless ``all_rows`` is set.
    """

    name: str
    fails_when: str
    allowed_share: float = 0.02
    all_rows: bool = False


EXPECTATIONS = (
    Expectation("retained", "NOT is_kept", all_rows=True),
    Expectation("vendor_present", "VendorID IS NULL"),
    Expectation("amount_present", "total_amount IS NULL"),
    Expectation("passengers_valid", "passenger_count IS NULL OR passenger_count <= 0"),
    Expectation("amount_not_negative", "total_amount < 0"),
    Expectation("distance_valid", "trip_distance <= 0"),
)


@dataclass(frozen=True)
class ValidationResult:
    """The overall pass/fail status of a validation run and its stored per-expectation results."""

    passed: bool
    verdicts: DataFrame


def evaluate_expectations(
    trips: DataFrame,
    expectations: Sequence[Expectation] = EXPECTATIONS,
    period: Period = PERIOD,
) -> DataFrame:
    """Evaluate all expectations in a single pass and return one result row for each.

    Thresholds are compared using integer arithmetic, so the comparison is exact.
    """
    if (
        len({expectation.name for expectation in expectations}) != len(expectations)
        or not expectations
    ):
        raise ValueError("Give at least one expectation, and each a name of its own")

    def expectation_aggs(expectation: Expectation) -> dict[str, Column]:
        in_scope = F.lit(True) if expectation.all_rows else F.col("is_kept")
        checked_count = F.count_if(in_scope)
        failed_count = F.count_if(in_scope & F.expr(expectation.fails_when))
        threshold = Fraction(str(expectation.allowed_share))
        passed = (
            failed_count.cast("decimal(19)") * threshold.denominator
            <= checked_count.cast("decimal(19)") * threshold.numerator
        )
        return {
            "checked_rows": checked_count,
            "failed_rows": failed_count,
            "passed": passed,
        }

    results = labeled_struct_array(
        "expectation",
        {
            expectation.name: expectation_aggs(expectation)
            for expectation in expectations
        },
    )
    flagged_trips = with_trip_times(trips).withColumn(
        "is_kept", passes_removal_rules(period)
    )
    return flagged_trips.agg(results.alias("rows")).select(F.inline("rows"))


def check_expectations(
    lake: Lakehouse, expectations: Sequence[Expectation] = EXPECTATIONS
) -> ValidationResult:
    """Validate Bronze and append the results, with the run timestamp, to the validation history table."""
    table = lake.table(lake.settings.tables.verdicts)
    previous_release = table.release_number()
    table.append(
        evaluate_expectations(
            lake.bronze.read(), expectations, lake.settings.period
        ).withColumn("checked_at", run_timestamp())
    )
    results_df = table.changes_since(previous_release).new_rows
    return ValidationResult(results_df.where(~F.col("passed")).isEmpty(), results_df)


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the trips in ``data_dir`` against the default expectations and return the stored results."""
    lake = Lakehouse.scratch(spark).with_inputs(bronze=read_trips(spark, data_dir))
    return check_expectations(lake).verdicts.drop("checked_at")


EXPECTATION_RESULTS_SQL = f"""
WITH {CURATION_SQL},
counts (expectation, checked_rows, failed_rows) AS (
    SELECT 'retained', count(*), count(*) FILTER (NOT is_kept) FROM judged
    UNION ALL SELECT 'vendor_present', count(*), count(*) - count(VendorID) FROM kept
    UNION ALL SELECT 'amount_present', count(*), count(*) - count(total_amount) FROM kept
    UNION ALL SELECT 'passengers_valid', count(*), count(*) - count(*) FILTER (passenger_count > 0) FROM kept
    UNION ALL SELECT 'amount_not_negative', count(*), count(*) FILTER (total_amount < 0) FROM kept
    UNION ALL SELECT 'distance_valid', count(*), count(*) FILTER (trip_distance <= 0) FROM kept
)
SELECT *, 50 * failed_rows <= checked_rows AS passed FROM counts
"""
