"""File-level quality gate: audit each loaded file before publishing, and hold failing files in full for review."""

import logging
from collections.abc import Mapping
from fractions import Fraction
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import run_timestamp
from tripmill.lakehouse import Lakehouse
from tripmill.operators.curation import CURATION_SQL
from tripmill.operators.joins import broadcast_if_small
from tripmill.plans.curate import write_silver
from tripmill.plans.publish import publish
from tripmill.quality.monitoring import defect_indicators
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips
from tripmill.sources.tables import rebalance_by_partition

log = logging.getLogger(__name__)

# Maximum fraction of a file's rows that may fail each check. A check is a defect indicator name or a SQL predicate.
FILE_FAILURE_THRESHOLDS = MappingProxyType(
    {"removed": 0.1, "null_passengers": 0.1, "negative_amount": 0.1}
)


def check_file_quality(
    trips_df: DataFrame,
    thresholds: Mapping[str, float] = FILE_FAILURE_THRESHOLDS,
    period: Period = PERIOD,
) -> DataFrame:
    """Return each file's ``records`` count, the ``failed_checks`` that exceed their threshold, and its ``status``."""
    indicators = defect_indicators(period)

    def exceeds_threshold(check: str, threshold: float) -> Column:
        max_ratio = Fraction(threshold).limit_denominator(100_000)
        failure_count = F.count_if(
            indicators[check] if check in indicators else F.expr(check)
        )
        return (
            failure_count * max_ratio.denominator > F.count("*") * max_ratio.numerator
        )

    failed_checks = F.nullif(
        F.concat_ws(
            ",",
            *(F.when(exceeds_threshold(*item), item[0]) for item in thresholds.items()),
        ),
        F.lit(""),
    )
    results_df = trips_df.groupBy("source_file").agg(
        F.count("*").alias("records"), failed_checks.alias("failed_checks")
    )
    return results_df.withColumn(
        "status", F.when(F.isnull("failed_checks"), "published").otherwise("held")
    )


def apply_file_quality_gate(
    lake: Lakehouse, thresholds: Mapping[str, float] = FILE_FAILURE_THRESHOLDS
) -> DataFrame:
    """Rebuild Silver and Gold from the Bronze files that pass, and the held-trips table from those that fail.

    Each table is replaced atomically, so the job is safe to rerun after an interruption. Returns the stored check
    results with each file's row counts in Silver and in the held-trips table.
    """
    bronze_df = lake.bronze.read()
    table_names = lake.settings.tables
    results_table = lake.table(table_names.file_verdicts)
    held_table = lake.table(table_names.held_trips)
    results_table.replace(
        check_file_quality(bronze_df, thresholds, lake.settings.period).withColumn(
            "checked_at", run_timestamp()
        )
    )
    held_files_df = broadcast_if_small(
        results_table.read()
        .where("status = 'held'")
        .select(F.col("source_file").alias("held"))
    )
    is_held = F.col("source_file").eqNullSafe(F.col("held"))
    held_table.replace(
        rebalance_by_partition(bronze_df.join(held_files_df, is_held, "semi"), ())
    )
    write_silver(
        lake.with_inputs(bronze=bronze_df.join(held_files_df, is_held, "anti"))
    )
    publish(lake)
    log.info(
        "Published the files that passed; the verdicts are in %s", results_table.name
    )

    report_df = results_table.read().drop("checked_at")
    for count_col, table in {
        "silver_rows": lake.silver,
        "held_rows": held_table,
    }.items():
        counts_df = (
            table.read().groupBy("source_file").agg(F.count("*").alias(count_col))
        )
        report_df = report_df.join(counts_df, "source_file", "left").fillna(
            0, [count_col]
        )
    return report_df


def gate_file_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality gate to the trips in ``data_dir``, and return the result for each source file."""
    return apply_file_quality_gate(
        Lakehouse.scratch(spark).with_inputs(bronze=read_trips(spark, data_dir))
    )


FILE_QUALITY_SQL = f"""
WITH {CURATION_SQL}
SELECT source_file, count(*) AS records,
    nullif(concat_ws(',',
        if(10 * count(*) FILTER (NOT is_kept) > records, 'removed', NULL),
        if(10 * count(*) FILTER (passenger_count IS NULL) > records, 'null_passengers', NULL),
        if(10 * count(*) FILTER (total_amount < 0) > records, 'negative_amount', NULL)
    ), '') AS failed_checks,
    if(failed_checks IS NULL, 'published', 'held') AS status,
    if(status = 'held', 0, count(*) FILTER (is_kept)) AS silver_rows, if(status = 'held', records, 0) AS held_rows
FROM judged GROUP BY source_file
"""
