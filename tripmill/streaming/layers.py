"""Streaming updates to the Bronze, Silver and Gold layers, using the same operators as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.lakehouse import Lakehouse
from tripmill.operators import metrics
from tripmill.operators.curation import filter_valid_trips, to_silver
from tripmill.plans.ingest import read_as_bronze
from tripmill.schema import BRONZE_PARTITIONS, SILVER_PARTITIONS
from tripmill.session import qualify_path
from tripmill.sources import landing
from tripmill.sources.datasets import literal_path
from tripmill.sources.tables import rebalance_by_partition
from tripmill.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream_to_completion,
    create_file_stream_reader,
    start_upsert_stream,
    start,
    read_trip_stream,
)


def start_bronze_stream(
    lake: Lakehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each landed file for the configured years to Bronze exactly once.

    A stream has a fixed schema while the source schemas vary, and Spark's file source would skip some file names. The
    query therefore streams the files' receipts, and each micro-batch reads its files with their own schemas. Files
    added to the landing zone manually are picked up at startup. Use ``reload_months`` for revised files.
    """
    root = qualify_path(lake.spark, lake.settings.landing_path)
    years = lake.settings.years
    landing.write_missing_receipts(lake.spark, root, years)
    receipts_glob = f"{literal_path(root)}/{landing.RECEIPTS_DIR}/{{{','.join(f'{year:04d}' for year in years)}}}"
    receipts_df = (
        create_file_stream_reader(lake.spark, pace)
        .schema(landing.RECEIPT_SCHEMA)
        .json(receipts_glob, mode="FAILFAST")
    )

    def ingest_batch(batch_df: DataFrame, batch_properties: dict) -> None:
        lake.bronze.append(
            read_as_bronze(batch_df.withColumn("path", landing.landed_path(root))),
            BRONZE_PARTITIONS,
            batch_properties,
        )

    return start(receipts_df, lake.bronze, ingest_batch, pace)


def curate_feed(
    lake: Lakehouse, feed_path: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append incoming trips to Silver regardless of lateness, using the fixed outlier threshold from the settings."""
    threshold = lake.settings.outliers.frozen_threshold
    curated_df = to_silver(
        filter_valid_trips(
            read_trip_stream(lake.spark, feed_path, pace), lake.settings.period
        ),
        threshold,
    )

    def append_batch(batch_df: DataFrame, batch_properties: dict) -> None:
        properties = batch_properties | {"outlier_threshold": threshold}
        lake.silver.append(
            rebalance_by_partition(batch_df, SILVER_PARTITIONS),
            SILVER_PARTITIONS,
            properties,
        )

    return start(curated_df, lake.silver, append_batch, pace)


def maintain_monthly_amount(
    lake: Lakehouse, feed_path: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update the monthly Gold table. A late-arriving trip updates the row for its pickup month."""
    monthly_df = metrics.monthly_amount(
        filter_valid_trips(
            read_trip_stream(lake.spark, feed_path, pace), lake.settings.period
        )
    )
    return start_upsert_stream(
        monthly_df, lake.monthly_amount, ["pickup_month"], pace, state_partitions=2
    )


def maintain_hourly_passengers(
    lake: Lakehouse, feed_path: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update the hourly Gold table for the report month."""
    curated_df = to_silver(
        filter_valid_trips(
            read_trip_stream(lake.spark, feed_path, pace), lake.settings.period
        ),
        threshold=None,
    )
    hourly_df = metrics.hourly_passengers(curated_df, lake.settings.report_month)
    return start_upsert_stream(
        hourly_df, lake.hourly_passengers, ["pickup_hour"], pace, state_partitions=2
    )


def stream_curate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips in ``data_dir`` into Silver and return the final table."""
    return run_stream_to_completion(spark, data_dir, curate_feed).silver.read()


def stream_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips in ``data_dir`` into the monthly Gold table and return its final rows."""
    return (
        run_stream_to_completion(spark, data_dir, maintain_monthly_amount)
        .monthly_amount.read()
        .drop("updated_at")
    )


def stream_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips in ``data_dir`` into the hourly Gold table and return its final rows."""
    return (
        run_stream_to_completion(spark, data_dir, maintain_hourly_passengers)
        .hourly_passengers.read()
        .drop("updated_at")
    )
