"""Ingest job: copy uploads to the landing zone and load them into Bronze."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import run_timestamp
from tripmill.lakehouse import Lakehouse
from tripmill.schema import BRONZE_PARTITIONS
from tripmill.sources import drifting, landing
from tripmill.sources.manifests import ManifestStats, compute_manifest_stats

log = logging.getLogger(__name__)


def read_as_bronze(
    manifest_df: DataFrame, manifest_stats: ManifestStats | None = None
) -> DataFrame:
    """Read all landed files in a manifest into the Bronze schema."""
    return with_bronze_columns(
        drifting.read_files(drifting.read_footers(manifest_df, manifest_stats))
    )


def with_bronze_columns(
    trips_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the Bronze partition columns and ingestion timestamp to trips that have a ``source_file`` column.

    ``year`` and ``month`` come from the file path, and may differ from the pickup month for late-arriving trips.
    """
    # Landed paths start with year=YYYY/month=MM, so fixed-position substrings avoid a regex match per row.
    return trips_df.withColumns(
        {
            "year": F.substring("source_file", 6, 4).cast("int"),
            "month": F.substring("source_file", 17, 2).cast("int"),
            "ingestion_timestamp": run_timestamp(loaded_at),
        }
    )


def read_landed_months(lake: Lakehouse, months: Collection[landing.Month]) -> DataFrame:
    """Read all landed files for the given months as Bronze rows. Raises ``NoUploadsError`` if there are none."""
    manifest_df = landing.list_landed(lake.spark, lake.settings.landing_path, months)
    manifest_stats = compute_manifest_stats(manifest_df)
    if not manifest_stats.files:
        raise landing.NoUploadsError(
            f"{lake.settings.landing_path} holds nothing to load for {lake.settings.years}"
        )
    return read_as_bronze(manifest_df, manifest_stats)


def ingest(lake: Lakehouse, verify: bool = False) -> DataFrame:
    """Land all uploads, overwrite Bronze with the landed files for the configured years, and return the landing report.

    The write needs no shuffle, since each file belongs to one partition. With ``verify``, previously landed files
    are compared with their uploads byte by byte.
    """
    settings = lake.settings
    report_df = landing.land_uploads(
        lake.spark, settings.upload_path, settings.landing_path, verify
    )
    months = landing.list_landed_months(
        lake.spark, settings.landing_path, settings.years
    )
    lake.bronze.replace(read_landed_months(lake, months), BRONZE_PARTITIONS)
    log.info("Published %s from %d month(s)", lake.bronze.name, len(months))
    return report_df
