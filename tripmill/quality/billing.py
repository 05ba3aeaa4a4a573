"""Billing reconciliation: compare itemized charges with totals, and match reversals to their original charges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.operators.curation import combine_with_and
from tripmill.operators.joins import with_group_aggregates
from tripmill.schema import CHARGE_COLUMNS, JOURNEY_KEY
from tripmill.sources.datasets import read_trips


def billing_discrepancy() -> Column:
    """Return the total amount minus the sum of the itemized charges, in dollars. Null charges count as 0."""
    return F.col("total_amount") - sum(
        F.coalesce(charge, F.lit(0.0)) for charge in CHARGE_COLUMNS
    )


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count reversals, charges and unmatched reversals per journey key and absolute amount with a negative total.

    Each charge matches at most one reversal. Both are counted in a single aggregation, which avoids a self-join.
    """
    total = F.col("total_amount")
    return (
        trips.groupBy(*JOURNEY_KEY, F.abs(total).alias("amount"))
        .agg(
            F.count_if(total < 0).alias("reversals"),
            F.count_if(total > 0).alias("charges"),
        )
        .where(F.col("reversals") > 0)
        .withColumn(
            "unmatched_reversals",
            F.greatest(F.col("reversals") - F.col("charges"), F.lit(0)),
        )
    )


def count_billing_discrepancies(trips: DataFrame) -> DataFrame:
    """Count trips by vendor and by the difference, in cents, between the total and the sum of the charges."""
    has_finite_amounts = is_finite("total_amount") & combine_with_and(
        F.isnull(charge) | is_finite(charge) for charge in CHARGE_COLUMNS
    )
    cents = billing_discrepancy() * 100
    # Adding a signed 0.5 and truncating matches ``round`` but avoids its per-row conversion to a decimal string.
    gap_cents = (cents + F.signum(cents) / 2).try_cast("long").alias("gap_cents")
    gap_counts = (
        trips.where(has_finite_amounts)
        .groupBy("VendorID", gap_cents)
        .agg(F.count("*").alias("records"))
    )
    vendor_share = (F.col("records") / F.col("vendor_records")).alias("vendor_share")
    return with_group_aggregates(
        gap_counts, ["VendorID"], vendor_records=F.sum("records")
    ).select(*gap_counts.columns, vendor_share)


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative totals to the charges they reverse, to distinguish adjustments from unmatched credits."""
    return match_reversals(read_trips(spark, data_dir))


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of discrepancies between itemized charges and totals for each vendor."""
    return count_billing_discrepancies(read_trips(spark, data_dir))


REVERSALS_SQL = f"""
SELECT {", ".join(JOURNEY_KEY)}, abs(total_amount) AS amount,
    count(*) FILTER (total_amount < 0) AS reversals, count(*) FILTER (total_amount > 0) AS charges,
    greatest(reversals - charges, 0) AS unmatched_reversals
FROM trips GROUP BY {", ".join(JOURNEY_KEY)}, amount HAVING reversals > 0
"""

BILLING_DISCREPANCIES_SQL = f"""
WITH billed AS (
    SELECT VendorID, total_amount, {" + ".join(f"coalesce({charge}, 0)" for charge in CHARGE_COLUMNS)} AS charged FROM trips
    WHERE isfinite(total_amount) AND {" AND ".join(f"isfinite({charge}) IS NOT FALSE" for charge in CHARGE_COLUMNS)}
)
SELECT VendorID, try_cast(round((total_amount - charged) * 100) AS BIGINT) AS gap_cents, count(*) AS records,
    records / sum(records) OVER (PARTITION BY VendorID) AS vendor_share
FROM billed GROUP BY VendorID, gap_cents
"""
