"""Migrate published tables to another file format, preserving their names and data."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.lakehouse import Lakehouse
from tripmill.plans.publish import mean_amount_by_month, mean_passengers_by_hour
from tripmill.sources.tables import Table, quoted

log = logging.getLogger(__name__)

# Labels used for the two Gold tables in run reports.
_TABLE_LABELS = {"monthly_amount": "gold_monthly", "hourly_passengers": "gold_hourly"}


class MigrationError(RuntimeError):
    """Raised when the migrated data does not match the source data."""


def migrate(lake: Lakehouse) -> DataFrame:
    """Rewrite each table that is not yet in the configured ``table_format``, and return a summary of all tables.

    A table's new files are published only if they contain the same rows, so a failed migration leaves the original
    table in place, and a rerun migrates only the remaining tables. The Gold metrics must also be unchanged.

    The source files are read once, with checksums computed during the copy. The new files are also read once,
    for both their checksums and their summary statistics.
    """
    tables = {
        role: lake.table(name) for role, name in asdict(lake.settings.tables).items()
    }
    tables = {role: table for role, table in tables.items() if table.release()}
    if not tables:
        raise LookupError(f"No table has been published in {lake.warehouse}")
    baseline_metrics = _snapshot_metrics(lake)
    release_mapping = {}
    target_stats = {}
    diff_counts = dict.fromkeys(tables, 0)

    def validate_copy(
        role: str, source_df: DataFrame, observation: Observation, target_df: DataFrame
    ) -> None:
        stats = target_stats[role] = target_df.agg(
            _checksums(source_df.columns), *_summary_aggregates(target_df.columns)
        ).first()
        # Spark may not report observed metrics for an empty write.
        checksums = (
            (observation.get["checksums"], stats.checksums) if stats.row_count else None
        )
        diff_counts[role] = count_changed_rows(source_df, target_df, checksums)
        if diff_counts[role]:
            raise MigrationError(
                f"{tables[role].name} would lose or gain {diff_counts[role]} row(s)"
            )

    for role, table in tables.items():
        release = table.published()
        if release.file_format != table.file_format:
            # Remap upstream release numbers so up-to-date tables stay current and the next update reprocesses nothing.
            properties = release.properties
            properties = properties | {
                name: new
                for name, (old, new) in release_mapping.items()
                if properties.get(name) == old
            }
            source_df, observation = table.read(), Observation()
            observed_df = source_df.observe(observation, _checksums(source_df.columns))
            table.replace(
                observed_df,
                release.partition_by,
                properties,
                check=partial(validate_copy, role, source_df, observation),
            )
            release_mapping[f"{role}_release"] = release.number, table.release_number()
            log.info(
                "Moved %s from %s to %s",
                table.name,
                release.file_format,
                table.file_format,
            )
    if _snapshot_metrics(lake) != baseline_metrics:
        raise MigrationError("The Gold tables no longer give the same answers")
    summary_dfs = (
        _summarize_table(role, table, diff_counts[role], target_stats.get(role))
        for role, table in tables.items()
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def count_changed_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    checksums: tuple[list, list] | None = None,
) -> int:
    """Count missing plus extra rows. The row-level diff needs a shuffle, so it runs only if 128-bit checksums differ.

    Pass precomputed ``checksums`` for both DataFrames to avoid scanning them again.
    """
    source_checksums, target_checksums = checksums or (
        df.agg(_checksums(source_df.columns)).first().checksums
        for df in (source_df, target_df)
    )
    if source_checksums == target_checksums:
        return 0
    columns = list(map(quoted, source_df.columns))
    signed_df = source_df.select(
        F.struct(*columns).alias("row"), F.lit(1).alias("sign")
    )
    signed_df = signed_df.union(target_df.select(F.struct(*columns), F.lit(-1)))
    return (
        signed_df.groupBy("row")
        .agg(F.abs(F.sum("sign")).alias("changed"))
        .agg(F.sum("changed"))
        .first()[0]
    )


def _checksums(column_names: Sequence[str]) -> Column:
    """Return two order-independent checksums, each a sum of row hashes with a different seed."""
    columns = [F.col(quoted(name)) for name in column_names]
    # xxhash64 skips nulls, so include null flags to capture their positions.
    null_flags = [column.isNull() for column in columns]
    hashes = (F.xxhash64(F.lit(seed), *columns, *null_flags) for seed in (0, 1))
    return F.array(*(F.sum(row_hash.cast("decimal(20)")) for row_hash in hashes)).alias(
        "checksums"
    )


def _snapshot_metrics(lake: Lakehouse) -> list[str]:
    """Collect the Gold metrics (one row per month or hour) as strings, so that NaN values compare equal."""
    queries = (
        (lake.monthly_amount, mean_amount_by_month),
        (lake.hourly_passengers, mean_passengers_by_hour),
    )
    return [repr(query(lake).collect()) for table, query in queries if table.release()]


def _summary_aggregates(column_names: Sequence[str]) -> tuple[Column, Column]:
    amount = F.lit(None).cast("double")
    if "total_amount" in column_names:
        amount = F.round(
            F.sum(F.when(is_finite("total_amount"), F.col("total_amount"))), 2
        )
    return F.count("*").alias("row_count"), amount.alias("amount")


def _summarize_table(
    role: str, table: Table, diff_count: int, stats: Row | None
) -> DataFrame:
    """Return a one-row table summary. The table is scanned only if no ``stats`` are available from validation."""
    if stats:
        totals_df = table.spark.sql(
            "SELECT ? AS row_count, ? AS amount", [stats.row_count, stats.amount]
        )
    else:
        df = table.read()
        totals_df = df.agg(*_summary_aggregates(df.columns))
    return totals_df.select(
        F.lit(_TABLE_LABELS.get(role, role)).alias("table_name"),
        F.lit(table.published().file_format).alias("stored_format"),
        F.col("row_count").cast("long"),
        F.col("amount").cast("double"),
        F.lit(diff_count).cast("long").alias("changed_rows"),
    )
