"""Shared utilities for streaming jobs: file sources, query startup and exactly-once sinks.

Each job stores its checkpoint under its target table's location, so a restart resumes where it stopped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tripmill.lakehouse import Lakehouse
from tripmill.plans.maintenance import compact
from tripmill.plans.publish import upsert
from tripmill.schema import TRIP_SCHEMA
from tripmill.session import overriding, qualify_path
from tripmill.sources import storage
from tripmill.sources.datasets import literal_path, table_path
from tripmill.sources.tables import Table

LAST_BATCH_KEY = "last_stream_batch"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. Without an interval such as ``5 minutes``, it processes the backlog and stops.

    Each micro-batch adds files to the table, so long-running streams should compact every ``compact_every`` batches.
    """

    every: str | None = None
    max_files_per_batch: int | None = None
    compact_every: int | None = None


AVAILABLE_NOW = TriggerConfig()


def create_file_stream_reader(
    spark: SparkSession, trigger: TriggerConfig
) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger.max_files_per_batch)
        if trigger.max_files_per_batch
        else reader
    )


def read_trip_stream(
    spark: SparkSession, feed_path: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Read ingested trips from a directory or a single file as a stream, using the declared trip schema."""
    qualified_path = qualify_path(spark, feed_path)
    if not storage.exists(qualified_path):
        raise FileNotFoundError(f"There is no feed at {qualified_path}")
    # Spark treats a plain path as a directory, but a glob pattern can also match a single file.
    parent, slash, name = literal_path(qualified_path).rpartition("/")
    return (
        create_file_stream_reader(spark, trigger)
        .schema(TRIP_SCHEMA)
        .parquet(parent + slash + "{" + name.replace(",", "\\,") + "}")
    )


def start(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, dict], object],
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` once per micro-batch, with properties it must commit with the rows.

    Spark may replay the last batch after a restart. The properties record whether it has already been committed.
    """
    checkpoint_path = f"{table.location}/_checkpoint"
    if table.release() and not (
        LAST_BATCH_KEY in table.properties() and storage.exists(checkpoint_path)
    ):
        raise ValueError(
            f"{table.name} was built by another job or has lost its checkpoint; stream into a new table"
        )

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.properties().get(LAST_BATCH_KEY, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{table.name} has batch {last_batch_id}, but its checkpoint has fallen back to {batch_id}"
            )
        if batch_id > last_batch_id:
            write_batch(batch_df, {LAST_BATCH_KEY: batch_id})
            if trigger.compact_every and (batch_id + 1) % trigger.compact_every == 0:
                compact(table)
        else:
            # A stateful query only commits its state when the batch is consumed, so write the replay to a no-op sink.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(write_idempotently).start()


def start_upsert_stream(
    agg_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    trigger: TriggerConfig,
    state_partitions: int,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into a table after each micro-batch.

    There is no watermark because late trips must never be dropped. The key space must therefore be bounded, for example
    by the period. Partial aggregation runs before the shuffle, so a few ``state_partitions`` suffice for any feed size.
    """
    # A query copies the session config at startup, and this setting determines its number of state store partitions.
    with overriding(
        agg_df.sparkSession, {"spark.sql.shuffle.partitions": state_partitions}
    ):
        return start(
            agg_df,
            table,
            lambda batch_df, batch_properties: upsert(
                table, batch_df, keys, properties=batch_properties
            ),
            trigger,
            "update",
        )


def run_stream_to_completion(
    spark: SparkSession, data_dir: str, job: Callable[[Lakehouse, str], StreamingQuery]
) -> Lakehouse:
    """Run a streaming job over all trips in ``data_dir`` in a scratch lakehouse, and return that lakehouse."""
    lake = Lakehouse.scratch(spark)
    job(lake, table_path(data_dir, "trips")).awaitTermination()
    return lake
