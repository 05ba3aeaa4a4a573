"""End-to-end pipeline from uploads to both Gold metrics, with support for resuming an interrupted run."""

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.lakehouse import Lakehouse
from tripmill.plans.curate import curate
from tripmill.plans.ingest import ingest
from tripmill.plans.publish import (
    query_stacked_metrics,
    publish_hourly_passengers,
    publish_monthly_amount,
)
from tripmill.sources.tables import Table

log = logging.getLogger(__name__)

_JOURNAL_NAME = "full_run"


class _Stage(NamedTuple):
    job: Callable[[Lakehouse], object]
    table: Table
    trips_per_row: str


def _build_stages(lake: Lakehouse) -> dict[str, _Stage]:
    return {
        "bronze": _Stage(ingest, lake.bronze, "1"),
        "silver": _Stage(curate, lake.silver, "1"),
        "gold_monthly": _Stage(
            publish_monthly_amount, lake.monthly_amount, "total_trips"
        ),
        "gold_hourly": _Stage(
            publish_hourly_passengers, lake.hourly_passengers, "valid_passenger_records"
        ),
    }


def run_all(lake: Lakehouse, resume: bool = False) -> DataFrame:
    """Rebuild every table from the uploads, and return the union of both Gold metrics.

    Each run first records every table's release. After an interruption, ``resume`` skips the stages whose table has a
    newer release, so publishing a table atomically marks its stage as complete.
    """
    journal = lake.journal(_JOURNAL_NAME)
    stages = _build_stages(lake)
    last_run = journal.last()
    initial_releases = {
        name: stage.table.release_number() for name, stage in stages.items()
    }
    is_resuming = resume and last_run is not None and not last_run["finished"]
    if is_resuming and last_run["settings"] != repr(lake.settings):
        raise ValueError(
            f"The stopped run had other settings, so start a new one instead: {last_run['settings']}"
        )
    completed_stages = (
        {
            name: run_id
            for name, run_id in _get_writer_run_ids(last_run, initial_releases).items()
            if run_id
        }
        if is_resuming
        else {}
    )
    run_record = {
        "run": last_run["run"] + 1 if last_run else 1,
        "settings": repr(lake.settings),
        "releases_found": initial_releases,
        "done_in_run": completed_stages,
    }
    journal.append(run_record | {"finished": False})
    for name, stage in stages.items():
        if name in completed_stages:
            log.info(
                "Run %d keeps %s from run %d",
                run_record["run"],
                stage.table.name,
                completed_stages[name],
            )
        else:
            stage.job(lake)
    journal.append(run_record | {"finished": True})
    return query_stacked_metrics(lake)


def summarize_run(lake: Lakehouse) -> DataFrame:
    """Return each published table's row count, underlying trip count and the ID of the run that wrote it.

    ``written_in_run`` is null for a table that the latest rebuild has not reached yet.
    """
    stages = {
        name: stage
        for name, stage in _build_stages(lake).items()
        if stage.table.release_number()
    }
    last_run = lake.journal(_JOURNAL_NAME).last()
    if last_run is None or not stages:
        raise LookupError(f"No run has published a table in {lake.warehouse}")
    writer_run_ids = _get_writer_run_ids(
        last_run, {name: stage.table.release_number() for name, stage in stages.items()}
    )
    summary_dfs = [
        stage.table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(F.expr(stage.trips_per_row)), F.lit(0)).alias(
                "trip_count"
            ),
            F.lit(writer_run_ids[name]).cast("int").alias("written_in_run"),
        )
        for name, stage in stages.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def _get_writer_run_ids(
    run_record: dict, releases: dict[str, int]
) -> dict[str, int | None]:
    """Map each table to the run that wrote it: this run, a run it resumed, or None if not yet written."""
    return {
        name: run_record["done_in_run"].get(
            name,
            run_record["run"] if release > run_record["releases_found"][name] else None,
        )
        for name, release in releases.items()
    }
