"""Refresh Silver's outlier flags when new data changes the threshold."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import holds
from tripmill.functions.times import pickup_month
from tripmill.lakehouse import Lakehouse
from tripmill.operators.curation import (
    CURATION_SQL,
    is_outlier,
    filter_valid_trips,
    outlier_threshold,
    to_silver,
)
from tripmill.plans.curate import write_silver
from tripmill.schema import SILVER_PARTITIONS
from tripmill.settings import OutlierRule
from tripmill.sources.datasets import read_trips
from tripmill.sources.tables import rebalance_by_partition

log = logging.getLogger(__name__)

_OUTLIER_FLAG_COLUMN = "is_total_amount_outlier"


@dataclass(frozen=True)
class FlagRefreshResult:
    """Silver snapshots and outlier thresholds before and after a refresh."""

    before: DataFrame
    after: DataFrame
    old_threshold: float | None
    new_threshold: float | None

    def by_month(self) -> DataFrame:
        """Count flagged trips before and after the refresh, and existing flags that changed, per pickup month."""
        flag_changed = holds(F.col(_OUTLIER_FLAG_COLUMN)) != holds(
            is_outlier(self.new_threshold)
        )
        before_df = self.before.select(
            "pickup_date",
            F.col(_OUTLIER_FLAG_COLUMN).alias("flagged_before"),
            flag_changed.alias("flags_changed"),
        )
        after_df = self.after.select(
            "pickup_date", F.col(_OUTLIER_FLAG_COLUMN).alias("flagged_after")
        )
        return (
            before_df.unionByName(after_df, allowMissingColumns=True)
            .groupBy(pickup_month())
            .agg(
                F.lit(self.old_threshold).cast("double").alias("old_threshold"),
                F.lit(self.new_threshold).cast("double").alias("new_threshold"),
                *(
                    F.count_if(name).alias(name)
                    for name in ("flagged_before", "flags_changed", "flagged_after")
                ),
            )
        )


def refresh_outliers(
    lake: Lakehouse, new_trips_df: DataFrame | None = None
) -> FlagRefreshResult:
    """Recompute the threshold over all of Silver and update the outlier flags, leaving other columns unchanged.

    Valid Bronze rows in ``new_trips_df`` count towards the threshold and are appended in the same commit, so they are
    written only once. Existing date partitions are rewritten only if a flag changes.
    """
    silver_table = lake.silver
    before_df = silver_table.read()
    old_threshold = silver_table.published().properties.get("outlier_threshold")
    valid_new_df = (
        before_df.limit(0)
        if new_trips_df is None
        else filter_valid_trips(new_trips_df, lake.settings.period)
    )
    amounts_df = before_df.select("total_amount").union(
        valid_new_df.select("total_amount")
    )
    new_threshold = (
        outlier_threshold(amounts_df, lake.settings.outliers).first().threshold
    )

    stale_df = before_df.where(
        ~F.col(_OUTLIER_FLAG_COLUMN).eqNullSafe(is_outlier(new_threshold))
    )
    stale_dates = [
        row.pickup_date for row in stale_df.select("pickup_date").distinct().collect()
    ]
    corrected_df = before_df.where(F.col("pickup_date").isin(stale_dates)).withColumn(
        _OUTLIER_FLAG_COLUMN, is_outlier(new_threshold)
    )
    silver_table.replace_partitions(
        rebalance_by_partition(
            corrected_df.unionByName(to_silver(valid_new_df, new_threshold)),
            SILVER_PARTITIONS,
        ),
        [(day,) for day in stale_dates],
        {"outlier_threshold": new_threshold},
    )
    log.info(
        "Moved the outlier threshold from %s to %s, rewriting %d date(s)",
        old_threshold,
        new_threshold,
        len(stale_dates),
    )
    return FlagRefreshResult(
        before_df, silver_table.read(), old_threshold, new_threshold
    )


def refresh_outlier_flags(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2023, 2, 1)
) -> DataFrame:
    """Build Silver from trips ingested before ``cutoff_date``, append the rest, and report flag changes by month.

    Thresholds are computed with exact quantiles.
    """
    trips_df = read_trips(spark, data_dir)
    is_new = F.col("ingestion_timestamp") >= cutoff_date.isoformat()
    lake = Lakehouse.scratch(spark, outliers=OutlierRule(rank_error=0)).with_inputs(
        bronze=trips_df.where(~is_new)
    )
    write_silver(lake)
    return refresh_outliers(lake, trips_df.where(is_new)).by_month()


FLAG_REFRESH_SQL = f"""
WITH {CURATION_SQL},
aged AS (SELECT *, ingestion_timestamp < '2023-02-01' AS is_old FROM kept),
compared AS (
    SELECT *,
        (SELECT quantile_disc(total_amount, 0.995) FROM aged WHERE is_old AND NOT isnan(total_amount)) AS old_threshold,
        (SELECT quantile_disc(total_amount, 0.995) FROM aged WHERE NOT isnan(total_amount)) AS new_threshold
    FROM aged
),
flagged AS (
    SELECT *, (total_amount > old_threshold) IS TRUE AS old_flag, (total_amount > new_threshold) IS TRUE AS new_flag
    FROM compared
)
SELECT pickup_month, old_threshold, new_threshold,
    count(*) FILTER (is_old AND old_flag) AS flagged_before,
    count(*) FILTER (is_old AND old_flag <> new_flag) AS flags_changed,
    count(*) FILTER (new_flag) AS flagged_after
FROM flagged GROUP BY ALL
"""
