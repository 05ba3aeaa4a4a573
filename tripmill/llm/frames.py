"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.operators.joins import null_safe_join
from tripmill.session import overriding, get_checkpoint_dir
from tripmill.sources.datasets import literal_path

# Composite key that distinguishes rows even when an id is null or shared by different texts.
ROW_KEY = ("doc_id", "text_hash")

_MATERIALIZE_CONF = {
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced, for character-level operations."""
    return F.make_valid_utf8(text_or_empty())


def content_hash(value: Column | str) -> Column:
    """Return a 128-bit hash to use in place of a text when only equality matters."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``ROW_KEY`` columns and ``text`` as UTF-8 bytes."""
    text = text_or_empty().cast("binary")
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if it has too few partitions to use all cores; otherwise return it without a shuffle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory and read it back, so it survives executor loss.

    Upstream shuffle files are cleaned up, so a job only needs enough local disk for one step at a time.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with overriding(spark, _MATERIALIZE_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def join_aggregated(rows: DataFrame, aggregated_df: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to a DataFrame that was just aggregated by the join key.

    Spark only optimizes a skewed join if both sides come directly from a shuffle, so the aggregated side is rebalanced.
    """
    return rows.join(aggregated_df.hint("rebalance"), key)


def with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window function, this never forces a group into a single task."""
    return join_aggregated(rows, rows.groupBy(key).agg(*aggregates), key)


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort so that rows with the same key are contiguous in one partition.

    Partitions by a hash of the key: after a join on the key, Spark would eliminate a shuffle on the key itself and
    could then split that key's rows across tasks.
    """
    return rows.repartition(F.xxhash64(key)).sortWithinPartitions(key)


def with_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **value_cols: Column,
) -> DataFrame:
    """Add a column for each keyword argument, holding its sum over the preceding rows of the same group.

    Rows are range-partitioned, and each partition is summed independently and then offset by the totals of the earlier
    partitions, so a group of any size is spread across tasks. ``rows`` is evaluated twice and should be cheap to compute.
    """
    ranged_df = store(
        rows.repartitionByRange(*keys, *order).withColumns(
            {"range_id": F.spark_partition_id(), **value_cols}
        )
    )
    range_keys = [*keys, "range_id"]

    def sum_preceding(
        name: str, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    range_totals = ranged_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = F.struct(
        *(sum_preceding(name, keys, ["range_id"]).alias(name) for name in value_cols)
    )
    joined_df = null_safe_join(
        ranged_df, range_totals.select(*range_keys, offsets.alias("shift")), range_keys
    )
    prefix_sums = {
        name: F.col("shift")[name] + sum_preceding(name, range_keys, order)
        for name in value_cols
    }
    return joined_df.withColumns(prefix_sums).drop("range_id", "shift")
