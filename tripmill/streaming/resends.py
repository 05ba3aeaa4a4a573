"""Streaming deduplication of trip records, with no limit on how late a duplicate can arrive.

Without a watermark, ``dropDuplicates`` would keep every record in its state store forever and send all duplicates of a
record to one task. Instead, the output table serves as the state. Each micro-batch looks up its record hashes in the
partitions for its own pickup dates. Full records are read and compared only for dates with a hash match.

Duplicates share a date and hash, so the shuffle that partitions the write by date also co-locates them. Spark can't
split a skewed date in that shuffle without separating duplicates, so each batch is counted first and its skewed dates
are salted by hash.
"""

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.times import fast_to_date
from tripmill.lakehouse import Lakehouse
from tripmill.operators.joins import broadcast_if_small, with_join_hint
from tripmill.schema import PICKUP, SOURCE_COLUMNS
from tripmill.session import overriding
from tripmill.sources.tables import rebalance_by_partition
from tripmill.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream_to_completion,
    start,
    read_trip_stream,
)

_DATE = "pickup_date"
_HASH = "record_hash"
_PIECE = "piece"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Estimated in-memory size of a record: eight bytes per column, plus a few words for keys and overhead.
_RECORD_BYTES = 8 * (len(SOURCE_COLUMNS) + 6)
_HASH_BUCKETS = 16


def drop_resends(
    lake: Lakehouse, feed_path: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate the feed, appending the first occurrence of each record to the unique trips table."""
    table = lake.table(lake.settings.tables.unique_trips)
    # Dates that can't be represented in a partition name go to the null partition.
    partition_date = F.when(F.year(PICKUP).between(1, 9999), fast_to_date(PICKUP))
    key_columns = partition_date.alias(_DATE), F.xxhash64(*SOURCE_COLUMNS).alias(_HASH)
    records_df = read_trip_stream(lake.spark, feed_path, pace).select(
        *SOURCE_COLUMNS, *key_columns
    )

    def append_new_records(batch_df: DataFrame, batch_properties: dict) -> None:
        spark = batch_df.sparkSession
        daily_stats = _compute_daily_partition_stats(batch_df)
        batch_df = _deduplicate_skewed_days(batch_df, daily_stats)
        new_df = (
            unseen(batch_df, table.read(), daily_stats)
            if table.release()
            else _repartition_by_day_and_salt(batch_df, daily_stats).distinct()
        )
        # Two shuffle partitions per full salt bucket keep collisions rare. AQE coalesces the small partitions.
        num_partitions = max(
            math.ceil(2 * sum(daily_stats["pieces"].to_pylist())),
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        )
        with overriding(spark, {_SHUFFLE_PARTITIONS_KEY: num_partitions}):
            table.append(
                new_df.select(*SOURCE_COLUMNS, *key_columns), [_DATE], batch_properties
            )

    return start(records_df, table, append_new_records, pace)


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips in ``data_dir`` through deduplication and return the final table."""
    lake = run_stream_to_completion(spark, data_dir, drop_resends)
    return lake.table(lake.settings.tables.unique_trips).read().drop(_DATE, _HASH)


def unseen(
    batch_df: DataFrame, existing_df: DataFrame, daily_stats: pa.Table
) -> DataFrame:
    """Return the batch's distinct records that are not in ``existing_df``, partitioned by date and salt."""
    batch_keys_df = broadcast_if_small(batch_df.select(_DATE, _HASH).distinct())
    matched_keys_df = broadcast_if_small(
        existing_df.where(_build_date_filter(batch_keys_df))
        .select(_DATE, _HASH)
        .join(batch_keys_df, _HASH, "semi")
    )
    candidates_df = existing_df.where(_build_date_filter(matched_keys_df)).join(
        matched_keys_df, _HASH, "semi"
    )
    combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
        candidates_df.withColumn("is_new", F.lit(False))
    )
    grouped = _repartition_by_day_and_salt(combined_df, daily_stats).groupBy(
        *SOURCE_COLUMNS, _DATE, _PIECE
    )
    return grouped.agg(F.every("is_new").alias("is_new")).where("is_new").drop("is_new")


def _compute_daily_partition_stats(batch_df: DataFrame) -> pa.Table:
    """Return each pickup ``day``'s size in target-sized partitions (``pieces``) and duplicate skew flag (``flooded``).

    Distinct records are distributed evenly across hash buckets. If a bucket exceeds the average by more than a full
    partition's worth of rows, the excess consists of duplicates.
    """
    rows_per_partition = (
        _get_advisory_partition_bytes(batch_df.sparkSession) / _RECORD_BYTES
    )
    bucket_counts_df = batch_df.groupBy(
        _pickup_day_key().alias("day"), F.pmod(_HASH, F.lit(_HASH_BUCKETS))
    ).count()
    total_rows = F.sum("count")
    max_bucket_rows = F.max("count")
    is_skewed = max_bucket_rows - total_rows / _HASH_BUCKETS > rows_per_partition
    return (
        bucket_counts_df.groupBy("day")
        .agg(
            (total_rows / rows_per_partition).alias("pieces"),
            is_skewed.alias("flooded"),
        )
        .toArrow()
    )


def _deduplicate_skewed_days(batch_df: DataFrame, daily_stats: pa.Table) -> DataFrame:
    """Pre-deduplicate skewed days so that map-side aggregation keeps a hot record from overloading a single task."""
    if not (
        skewed_days := daily_stats.filter(daily_stats["flooded"])["day"].to_pylist()
    ):
        return batch_df
    is_skewed = _pickup_day_key().isin(skewed_days)
    return batch_df.where(~is_skewed).union(batch_df.where(is_skewed).distinct())


def _repartition_by_day_and_salt(df: DataFrame, daily_stats: pa.Table) -> DataFrame:
    """Repartition by date and salt, so that a subsequent aggregation on both needs no additional shuffle.

    Hashes don't compress, so they are dropped before the shuffle and recomputed for the write.
    """
    stats_df = with_join_hint(
        df.sparkSession.createDataFrame(daily_stats), len(daily_stats)
    )
    salted_df = df.join(stats_df, _pickup_day_key() == stats_df["day"]).withColumn(
        _PIECE, F.pmod(_HASH, F.ceil(stats_df["pieces"]))
    )
    return rebalance_by_partition(
        salted_df.drop(_HASH, *stats_df.columns), [_DATE, _PIECE]
    )


def _pickup_day_key() -> Column:
    """Return the pickup date as days since the epoch, with a sentinel value for null dates."""
    return F.coalesce(F.unix_date(_DATE), F.lit(-(2**31)))


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _build_date_filter(df: DataFrame) -> Column:
    date_key = F.coalesce(F.col(_DATE).cast("string"), F.lit("unknown"))
    return date_key.isin([day for (day,) in df.select(date_key).distinct().collect()])


UNIQUE_RECORDS_SQL = f"SELECT DISTINCT {', '.join(SOURCE_COLUMNS)} FROM trips"
