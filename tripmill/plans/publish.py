"""Metrics job: build the two Gold tables from Silver and run the business queries against them."""

from collections.abc import Mapping, Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import run_timestamp
from tripmill.lakehouse import Lakehouse
from tripmill.operators import metrics
from tripmill.operators.curation import CURATION_SQL, build_silver
from tripmill.operators.merge import merge_rows
from tripmill.operators.metrics import METRICS_SQL
from tripmill.session import materialize
from tripmill.sources.datasets import read_trips
from tripmill.sources.tables import Table, quote_table_name


def publish_monthly_amount(lake: Lakehouse) -> None:
    monthly_df = metrics.monthly_amount(lake.silver.read()).withColumn(
        "updated_at", run_timestamp()
    )
    lake.monthly_amount.replace(monthly_df, properties=get_gold_provenance(lake))


def publish_hourly_passengers(lake: Lakehouse) -> None:
    hourly_df = metrics.hourly_passengers(
        lake.silver.read(), lake.settings.report_month
    ).withColumn("updated_at", run_timestamp())
    lake.hourly_passengers.replace(hourly_df, properties=get_gold_provenance(lake))


def publish(lake: Lakehouse) -> DataFrame:
    """Overwrite both Gold tables, then read them back and return them stacked in one DataFrame."""
    publish_monthly_amount(lake)
    publish_hourly_passengers(lake)
    return metrics.stack_metrics(
        lake.monthly_amount.read(), lake.hourly_passengers.read()
    )


def get_gold_provenance(lake: Lakehouse) -> dict:
    """Return table properties recording the source Silver release, so a later merge can detect changed months."""
    return {"silver_release": lake.silver.release_number()}


def upsert(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    recomputed_filter: Column | None = None,
    properties: Mapping | None = None,
) -> DataFrame:
    """Upsert metric rows into a table using ``merge_rows``, and return each key's row with its ``action``.

    An existing table is rewritten only if a row changes, so the upsert is idempotent.
    """
    exists = table.release() is not None
    target_df = (
        table.read()
        if exists
        else source_df.withColumn("updated_at", run_timestamp()).limit(0)
    )
    merged_df = materialize(merge_rows(target_df, source_df, keys, recomputed_filter))
    if exists and merged_df.where(F.col("action") != "unchanged").isEmpty():
        table.set_properties(properties or {})
    else:
        table.replace(
            merged_df.where(F.col("action") != "deleted").drop("action"),
            properties=properties,
        )
    return merged_df


def mean_amount_by_month(lake: Lakehouse) -> DataFrame:
    """Query the average total amount per trip for each month."""
    return _run_sql_file(lake.monthly_amount, "monthly_amount")


def mean_passengers_by_hour(lake: Lakehouse) -> DataFrame:
    """Query the average passenger count for each hour of the day in the report month."""
    return _run_sql_file(lake.hourly_passengers, "hourly_passengers")


def query_stacked_metrics(lake: Lakehouse) -> DataFrame:
    return metrics.stack_metrics(
        mean_amount_by_month(lake), mean_passengers_by_hour(lake)
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job on the trips in ``data_dir`` and return both Gold tables, stacked."""
    return publish(_create_scratch_lakehouse(spark, data_dir))


def answer_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly metric for the trips in ``data_dir`` and query the Gold table with SQL."""
    lake = _create_scratch_lakehouse(spark, data_dir)
    publish_monthly_amount(lake)
    return mean_amount_by_month(lake)


def answer_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly metric for the trips in ``data_dir`` and query the Gold table with SQL."""
    lake = _create_scratch_lakehouse(spark, data_dir)
    publish_hourly_passengers(lake)
    return mean_passengers_by_hour(lake)


def _run_sql_file(table: Table, query_name: str) -> DataFrame:
    """Run the analysts' ``<query_name>.sql`` file unmodified, exposing ``table`` as a CTE named ``query_name``."""
    query = (files("tripmill") / "answers" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
    table.register()
    return table.spark.sql(
        f"WITH {query_name} AS (TABLE {quote_table_name(table.name)})\n{query}"
    )


def _create_scratch_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    return Lakehouse.scratch(spark).with_inputs(
        silver=build_silver(read_trips(spark, data_dir))
    )


STACKED_METRICS_SQL = f"WITH {CURATION_SQL}, {METRICS_SQL} SELECT * FROM stacked"
MONTHLY_AMOUNT_SQL = (
    f"WITH {CURATION_SQL}, {METRICS_SQL} SELECT * FROM monthly ORDER BY pickup_month"
)
HOURLY_PASSENGERS_SQL = (
    f"WITH {CURATION_SQL}, {METRICS_SQL} SELECT * FROM hourly ORDER BY pickup_hour"
)
