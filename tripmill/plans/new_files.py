"""Incremental ingest from the upload folder: load each file exactly once, and quarantine invalid files.

A run reads its new files once, stages a ledger entry for each, and appends the valid files to Bronze, recording the
staging path in the same commit. Only then are the entries appended to the file ledger. If Bronze is ahead of the
ledger, the next run syncs the ledger first, so an interruption never loses or duplicates a file, and the ledger never
shows an uncommitted load.
"""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.lakehouse import Lakehouse
from tripmill.operators.joins import broadcast_if_small
from tripmill.plans.ingest import with_bronze_columns
from tripmill.schema import BRONZE_PARTITIONS
from tripmill.session import materialize
from tripmill.sources import drifting, landing
from tripmill.sources.datasets import literal_path
from tripmill.sources.manifests import ManifestStats, compute_manifest_stats
from tripmill.sources.tables import Table, rebalance_by_partition

log = logging.getLogger(__name__)

_LEDGER_OUTPUT_COLUMNS = (
    "run",
    "file_name",
    "status",
    "reason",
    "row_count",
    "path",
    "sha256",
)


def load_new_files(lake: Lakehouse, retry_quarantined: bool = False) -> DataFrame:
    """Append unprocessed uploads to Bronze, and return this run's ledger entries.

    Files are identified by name. Each is ``loaded``, ``quarantined`` in full with a ``reason``, or ``deferred``
    until its year is among the configured years. Adds a ``loaded_in_run`` column to Bronze. Set ``retry_quarantined``
    to reprocess quarantined files after repairing them.
    """
    ledger = _get_ledger_table(lake)
    if lake.bronze.release() and "last_run" not in lake.bronze.properties():
        raise ValueError(
            f"{lake.bronze.name} was built by another job, so the ledger can't tell which files it holds"
        )
    _sync_ledger(lake)
    run_id = ledger.properties().get("last_run", 0) + 1
    unprocessed_df = _find_unprocessed_files(lake, retry_quarantined)
    manifest_stats = compute_manifest_stats(unprocessed_df)
    if manifest_stats.files or not ledger.release():
        _load_into_bronze(lake, unprocessed_df, manifest_stats, run_id)
        _sync_ledger(lake)
    else:
        ledger.set_properties({"last_run": run_id})
    return handled_files(lake).where(F.col("run") == run_id)


def handled_files(lake: Lakehouse) -> DataFrame:
    """Return the status of each file in each run. Quarantined files remain in the landing zone, at ``path``."""
    return _get_ledger_table(lake).read().select(*_LEDGER_OUTPUT_COLUMNS)


def _get_ledger_table(lake: Lakehouse) -> Table:
    return lake.table(lake.settings.tables.file_ledger)


def _find_unprocessed_files(lake: Lakehouse, retry_quarantined: bool) -> DataFrame:
    uploads_df = landing.list_uploads(lake.spark, lake.settings.upload_path).where(
        F.col("source_file").isNotNull()
    )
    if not _get_ledger_table(lake).release():
        return uploads_df
    is_retryable = F.col("status").isin(
        "deferred", *["quarantined"] * retry_quarantined
    )
    should_retry = is_retryable & F.col("year").isin(*lake.settings.years)
    return materialize(
        uploads_df.join(
            _get_ledger_table(lake).read().where(~should_retry), "file_name", "anti"
        )
    )


def _load_into_bronze(
    lake: Lakehouse, uploads_df: DataFrame, manifest_stats: ManifestStats, run_id: int
) -> None:
    started_at = datetime.now(UTC)
    in_configured_years = F.col("year").isin(*lake.settings.years)
    files_df = drifting.read_footers(
        landing.land_files(uploads_df, lake.settings.landing_path, manifest_stats),
        manifest_stats,
    )
    trips_df, invalid_files_df = drifting.try_read_files(
        files_df.where(in_configured_years)
    )
    invalid_files_df = broadcast_if_small(invalid_files_df)

    status = (
        F.when(~in_configured_years, "deferred")
        .when(F.col("reason").isNull(), "loaded")
        .otherwise("quarantined")
    )
    entries_df = files_df.join(invalid_files_df, "source_file", "left").withColumns(
        {"status": status, "run": F.lit(run_id)}
    )
    staging_path = f"{_get_ledger_table(lake).location}/_verdicts/run-{run_id}-{uuid.uuid4().hex[:8]}"
    entries_df.select(*_LEDGER_OUTPUT_COLUMNS, "year").write.parquet(staging_path)

    bronze_df = with_bronze_columns(
        trips_df.join(invalid_files_df, "source_file", "anti").select(
            *trips_df.columns
        ),
        started_at,
    )
    bronze_df = rebalance_by_partition(
        bronze_df.withColumn("loaded_in_run", F.lit(run_id)), BRONZE_PARTITIONS
    )
    lake.bronze.append(
        bronze_df, BRONZE_PARTITIONS, {"last_run": run_id, "verdicts": staging_path}
    )
    log.info("Added the files of run %d to %s", run_id, lake.bronze.name)


def _sync_ledger(lake: Lakehouse) -> None:
    """Append the staged entries of the last run committed to Bronze, if the ledger is behind."""
    ledger = _get_ledger_table(lake)
    bronze_properties = lake.bronze.properties()
    if bronze_properties.get("last_run", 0) > ledger.properties().get("last_run", 0):
        entries_df = lake.spark.read.parquet(
            literal_path(bronze_properties["verdicts"])
        )
        ledger.append(
            entries_df, properties={"last_run": bronze_properties["last_run"]}
        )
