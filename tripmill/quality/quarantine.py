"""Quarantine the trips rejected by curation, so that every removal can be traced to the rules it failed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import holds
from tripmill.lakehouse import Lakehouse
from tripmill.operators.curation import (
    CURATION_SQL,
    passes_removal_rules,
    removal_rules,
)
from tripmill.schema import TRIP_SCHEMA
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips
from tripmill.sources.tables import rebalance_by_partition

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when the retained and quarantined row counts don't add up to the input row count."""


def rejected_trips(trips: DataFrame, period: Period = PERIOD) -> DataFrame:
    """Return the trips that curation rejects, unchanged except for a comma-separated ``failed_rules`` column."""
    failed_rule_names = [
        F.when(~holds(rule), name) for name, rule in removal_rules(period).items()
    ]
    return trips.where(~passes_removal_rules(period)).withColumn(
        "failed_rules", F.concat_ws(",", *failed_rule_names)
    )


def quarantine(lakehouse: Lakehouse) -> DataFrame:
    """Overwrite the quarantine table with the rejected Bronze trips, reconcile row counts, and return the table."""
    bronze = lakehouse.bronze.read()
    period = lakehouse.settings.period
    table = lakehouse.table(lakehouse.settings.tables.quarantine)
    table.replace(rebalance_by_partition(rejected_trips(bronze, period), ()))
    quarantined_trips = table.read()
    input_count, retained_count = bronze.agg(
        F.count("*"), F.count_if(passes_removal_rules(period))
    ).first()
    quarantined_count = quarantined_trips.count()
    if retained_count + quarantined_count != input_count:
        raise ReconciliationError(
            f"{retained_count} retained and {quarantined_count} quarantined trips don't add up to {input_count}"
        )
    log.info(
        "Quarantined %d of %d trips in %s", quarantined_count, input_count, table.name
    )
    return quarantined_trips


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected trips in ``data_dir`` and return the written table."""
    return quarantine(
        Lakehouse.scratch(spark).with_inputs(bronze=read_trips(spark, data_dir))
    )


REJECTED_TRIPS_SQL = f"""
WITH {CURATION_SQL}
SELECT {", ".join(TRIP_SCHEMA.names)},
    concat_ws(',', if(in_period, NULL, 'period'), if(has_duration, NULL, 'duration'), if(no_phantom, NULL, 'phantom'))
        AS failed_rules
FROM judged WHERE NOT is_kept
"""
