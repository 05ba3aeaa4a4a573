"""Incrementally apply new and revised uploads to existing tables, rewriting only the affected partitions.

Silver records the Bronze release it was built from, and Gold records the Silver release. Each update processes the
changes since that release and commits atomically, so it is idempotent and safe to rerun after an interruption.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import first_of_month
from tripmill.lakehouse import Lakehouse
from tripmill.operators import metrics
from tripmill.operators.curation import filter_valid_trips, to_silver
from tripmill.plans.curate import get_silver_provenance
from tripmill.plans.ingest import read_as_bronze, read_landed_months
from tripmill.plans.publish import (
    get_gold_provenance,
    mean_amount_by_month,
    publish_monthly_amount,
    upsert,
)
from tripmill.schema import BRONZE_PARTITIONS, PICKUP, SILVER_PARTITIONS
from tripmill.settings import Period
from tripmill.sources import landing
from tripmill.sources.tables import rebalance_by_partition

log = logging.getLogger(__name__)


def append_uploads(lake: Lakehouse, file_names: Collection[str]) -> None:
    """Land the named uploads and append their rows to Bronze, skipping files that are already loaded."""
    uploads_df, month_by_file = _find_uploads(lake, file_names)
    partition_path = F.format_string("year=%04d/month=%02d/", "year", "month")
    pruned_bronze_df = lake.bronze.read().where(
        partition_path.isin([landing.month_folder(*m) for m in month_by_file.values()])
    )
    loaded_files_df = (
        pruned_bronze_df.select("source_file")
        .where(F.col("source_file").isin(list(month_by_file)))
        .distinct()
    )
    new_files = month_by_file.keys() - {
        row.source_file for row in loaded_files_df.collect()
    }
    if new_files:
        landed_df = landing.land_files(
            uploads_df.where(F.col("source_file").isin(new_files)),
            lake.settings.landing_path,
        )
        lake.bronze.append(read_as_bronze(landed_df), BRONZE_PARTITIONS)
    log.info(
        "Added %d of %d upload(s) to %s",
        len(new_files),
        len(month_by_file),
        lake.bronze.name,
    )


def reload_months(lake: Lakehouse, file_names: Collection[str]) -> None:
    """Land the named new or revised uploads, and overwrite their monthly Bronze partitions from the landing zone."""
    uploads_df, month_by_file = _find_uploads(lake, file_names)
    landing.land_files(uploads_df, lake.settings.landing_path)
    months = set(month_by_file.values())
    lake.bronze.replace_partitions(read_landed_months(lake, months), months)
    log.info("Replaced %s in %s", sorted(months), lake.bronze.name)


@dataclass(frozen=True)
class SilverUpdate:
    """Silver snapshots before and after an update, the trips added from Bronze, and the dates that changed."""

    before: DataFrame
    after: DataFrame
    added: DataFrame
    touched_dates: list[date]

    def followed_by(self, next_update: Self) -> Self:
        """Combine this update with a subsequent one."""
        touched_dates = sorted({*self.touched_dates, *next_update.touched_dates})
        return replace(
            self,
            after=next_update.after,
            added=self.added.unionByName(next_update.added),
            touched_dates=touched_dates,
        )

    def by_date(self) -> DataFrame:
        """Return per-date trip counts (before, added, after), the final total amount, and whether the date changed."""

        def tag_side(df: DataFrame, label: str, *columns: str) -> DataFrame:
            return df.select("pickup_date", F.lit(label).alias("side"), *columns)

        tagged_df = tag_side(self.before, "before").union(tag_side(self.added, "added"))
        return (
            tagged_df.unionByName(
                tag_side(self.after, "after", "total_amount"), allowMissingColumns=True
            )
            .groupBy("pickup_date")
            .agg(
                *(
                    F.count_if(F.col("side") == label).alias(f"trips_{label}")
                    for label in ("before", "added", "after")
                ),
                F.round(F.sum("total_amount"), 2).alias("amount_after"),
            )
            .withColumn("touched", F.col("pickup_date").isin(self.touched_dates))
        )


def update_silver(lake: Lakehouse) -> SilverUpdate:
    """Sync Silver with the current Bronze release and configured period, producing the same trips as a full rebuild.

    New trips are appended. A date partition is rewritten only if it contains trips from a replaced Bronze month.
    The outlier threshold is unchanged until ``refresh_outliers`` recomputes it.
    """
    silver_table = lake.silver
    period = lake.settings.period
    base_release = silver_table.release()
    if base_release is None or not base_release.properties.get("bronze_release"):
        raise ValueError(
            f"{silver_table.name} was not curated from a published Bronze table; run the curation job first"
        )
    before_df = silver_table.read()
    if get_silver_provenance(lake).items() <= base_release.properties.items():
        return SilverUpdate(before_df, before_df, before_df.limit(0), [])

    bronze_changes = lake.bronze.changes_since(
        base_release.properties["bronze_release"]
    )
    previous_period = Period.parse(base_release.properties["period"])
    pending_df = bronze_changes.new_rows.where(previous_period.contains(PICKUP))
    if period.start < previous_period.start or period.end > previous_period.end:
        pending_df = pending_df.unionByName(
            lake.bronze.read().where(~previous_period.contains(PICKUP))
        )
    added_df = to_silver(
        filter_valid_trips(pending_df, period),
        base_release.properties["outlier_threshold"],
    )

    replaced_folders = [
        landing.month_folder(int(year), int(month))
        for year, month in bronze_changes.withdrawn
    ]
    is_superseded = F.lit(False)
    for folder in replaced_folders:
        is_superseded |= F.col("source_file").startswith(folder)
    # Find the affected dates from the replaced Bronze files. Fall back to a full Silver scan only if they were deleted.
    superseded_df = (
        before_df.where(is_superseded)
        if bronze_changes.old_rows is None
        else filter_valid_trips(bronze_changes.old_rows, previous_period)
    )
    dates_to_rewrite = (
        [
            row.pickup_date
            for row in superseded_df.select("pickup_date").distinct().collect()
        ]
        if replaced_folders
        else []
    )
    retained_df = before_df.where(
        F.col("pickup_date").isin(dates_to_rewrite)
        & period.contains("pickup_date")
        & ~is_superseded
    )
    expired_dates = [
        day
        for day in _parse_partition_dates(base_release.partitions)
        if not period.start <= day < period.end
    ]

    silver_table.replace_partitions(
        rebalance_by_partition(retained_df.unionByName(added_df), SILVER_PARTITIONS),
        [(day,) for day in dates_to_rewrite + expired_dates],
        get_silver_provenance(lake),
    )
    silver_changes = silver_table.changes_since(base_release.number)
    touched_dates = _parse_partition_dates(
        silver_changes.extended | silver_changes.withdrawn
    )
    log.info(
        "Updated %d date(s) of %s, rewriting %d",
        len(touched_dates),
        silver_table.name,
        len(dates_to_rewrite),
    )
    return SilverUpdate(before_df, silver_table.read(), added_df, touched_dates)


def merge_monthly_amount(lake: Lakehouse) -> DataFrame:
    """Recompute the months with changed Silver partitions, upsert them into Gold, and return the merged table.

    Each row includes its merge ``action``. Months with no remaining trips are deleted.
    """
    gold_table = lake.monthly_amount
    silver_df = lake.silver.read()
    is_recomputed = F.lit(True)
    if last_silver_release := gold_table.properties().get("silver_release"):
        changes = lake.silver.changes_since(last_silver_release)
        changed_months = {
            day.replace(day=1)
            for day in _parse_partition_dates(changes.extended | changes.withdrawn)
        }
        silver_df = silver_df.where(first_of_month("pickup_date").isin(changed_months))
        is_recomputed = F.col("pickup_month").cast("date").isin(changed_months)
    merged_df = upsert(
        gold_table,
        metrics.monthly_amount(silver_df),
        ["pickup_month"],
        is_recomputed,
        get_gold_provenance(lake),
    )
    return (
        gold_table.read()
        .drop("updated_at")
        .join(merged_df.select("pickup_month", "action"), "pickup_month")
    )


def merge_hourly_passengers(lake: Lakehouse) -> DataFrame:
    """Recompute the report month's hourly metrics and upsert them into Gold. Only that month of Silver is read."""
    updates_df = metrics.hourly_passengers(
        lake.silver.read(), lake.settings.report_month
    )
    return upsert(
        lake.hourly_passengers,
        updates_df,
        ["pickup_hour"],
        F.lit(True),
        get_gold_provenance(lake),
    )


def backfill(lake: Lakehouse) -> DataFrame:
    """Load the missing data after the configured years or period are extended, and return the updated monthly metric.

    Existing Bronze partitions are not rewritten, but their trips that the previous period excluded are added to Silver.
    """
    loaded_months = {
        (int(year), int(month)) for year, month in lake.bronze.published().partitions
    }
    missing_months = (
        set(
            landing.list_landed_months(
                lake.spark, lake.settings.landing_path, lake.settings.years
            )
        )
        - loaded_months
    )
    if missing_months:
        lake.bronze.append(read_landed_months(lake, missing_months))
    update_silver(lake)
    publish_monthly_amount(lake)
    return mean_amount_by_month(lake)


def _find_uploads(
    lake: Lakehouse, file_names: Collection[str]
) -> tuple[DataFrame, dict[str, landing.Month]]:
    """Return the manifest of the named uploads and a mapping from each ``source_file`` to its month."""
    settings = lake.settings
    is_requested = F.col("file_name").isin(list(file_names)) & F.col("year").isin(
        *settings.years
    )
    uploads_df = landing.list_uploads(lake.spark, settings.upload_path).where(
        is_requested
    )
    matched_uploads = (
        uploads_df.select("file_name", "source_file", "year", "month")
        .distinct()
        .collect()
    )
    if missing_files := set(file_names) - {
        upload.file_name for upload in matched_uploads
    }:
        raise landing.NoUploadsError(
            f"Not among the uploads for {settings.years}: {', '.join(sorted(missing_files))}"
        )
    return uploads_df, {
        upload.source_file: (upload.year, upload.month) for upload in matched_uploads
    }


def _parse_partition_dates(partitions: Collection[tuple[str]]) -> list[date]:
    return sorted(date.fromisoformat(day) for (day,) in partitions)
