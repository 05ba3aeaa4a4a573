"""Curation job: build Silver from Bronze and audit the output."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tripmill.lakehouse import Lakehouse
from tripmill.operators.curation import filter_valid_trips, outlier_threshold, to_silver
from tripmill.quality import audits
from tripmill.schema import SILVER_PARTITIONS
from tripmill.sources.datasets import read_trips
from tripmill.sources.tables import rebalance_by_partition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationReport:
    """Preview rows of the written table, plus its null, range, flag and retention metrics keyed by name."""

    outlier_threshold: float | None
    preview: list[Row]
    audit: dict


def curate(lake: Lakehouse) -> CurationReport:
    """Write Silver, then read back and audit the published table."""
    threshold = write_silver(lake)
    silver_df = lake.silver.read()
    audit_metrics = (
        audits.run_all_audits(lake.bronze.read(), silver_df).first().asDict()
    )
    log.info(
        "Published %s with outlier threshold %s: %s",
        lake.silver.name,
        threshold,
        audit_metrics,
    )
    return CurationReport(threshold, audits.preview(silver_df).collect(), audit_metrics)


def write_silver(lake: Lakehouse) -> float | None:
    """Overwrite Silver with the valid Bronze trips and their quality flags, and return the outlier threshold used.

    One pass computes the threshold and a second writes. Flags are added after the shuffle to reduce shuffle size.
    """
    valid_df = filter_valid_trips(lake.bronze.read(), lake.settings.period)
    threshold = outlier_threshold(valid_df, lake.settings.outliers).first().threshold
    lake.silver.replace(
        to_silver(rebalance_by_partition(valid_df, SILVER_PARTITIONS), threshold),
        SILVER_PARTITIONS,
        get_silver_provenance(lake) | {"outlier_threshold": threshold},
    )
    return threshold


def get_silver_provenance(lake: Lakehouse) -> dict:
    """Return Silver's provenance properties, which incremental updates use to find unprocessed data."""
    return {
        "bronze_release": lake.bronze.release_number(),
        "period": str(lake.settings.period),
    }


def curate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curation job with the trips in ``data_dir`` as Bronze, and return the written Silver table."""
    lake = Lakehouse.scratch(spark).with_inputs(bronze=read_trips(spark, data_dir))
    curate(lake)
    return lake.silver.read()
