"""Deterministic random sampling for rows without a unique key.

``rand`` depends on row order, and sampling by content hash would select all duplicates of a record or none.
Instead, each stratum is logically ordered by hash, with duplicates adjacent, and random indices are sampled from that
ordering. No full sort is needed: one pass counts the rows in each hash bucket, and a second fetches only the buckets
that contain a sampled index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.joins import broadcast_if_small, null_safe_join
from tripmill.operators.ranks import with_running_totals
from tripmill.session import materialize

_NUM_HASH_BUCKETS = 1 << 15


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    sample_size: int,
    seed: int = 0,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement from each stratum, keeping all rows of smaller strata.

    Duplicate rows are separate candidates, and the sample is independent of row order, partitioning and task retries.
    The first pass hashes only the ``spread_by`` columns (all by default), which should have high cardinality.
    """
    bucketed_df = df.withColumn(
        "stretch",
        F.pmod(F.xxhash64(*(spread_by or df.columns)), F.lit(_NUM_HASH_BUCKETS)),
    )
    offsets_df = broadcast_if_small(
        _sample_bucket_offsets(
            bucketed_df.groupBy(stratum_col, "stretch").count(),
            stratum_col,
            sample_size,
            seed,
        )
    )
    candidates_df = (
        null_safe_join(bucketed_df, offsets_df, [stratum_col, "stretch"])
        .groupBy(*bucketed_df.columns, "offsets")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "order", F.struct(F.hash(*df.columns).alias("content_hash"), *df.columns)
        )
    )
    sub_bucket = F.shiftright("order.content_hash", 26)
    cumulative_df = with_running_totals(
        candidates_df, [stratum_col, "stretch"], "order", sub_bucket, ["copies"]
    )
    end_offset = F.col("running_copies")
    matched_offsets = F.filter(
        "offsets",
        lambda offset: (offset >= end_offset - F.col("copies")) & (offset < end_offset),
    )
    return cumulative_df.withColumn("offset", F.explode(matched_offsets)).select(
        *df.columns
    )


def _sample_bucket_offsets(
    counts_df: DataFrame, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Return the hash buckets that contain sampled indices, with their ``offsets`` from the start of the bucket."""
    counts_df = materialize(counts_df)
    running_window = Window.partitionBy(stratum_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    start_index = F.sum("count").over(running_window.orderBy("stretch")) - F.col(
        "count"
    )
    bucket_starts_df = counts_df.select(
        stratum_col,
        start_index.alias("place"),
        F.struct("stretch", start_index.alias("start")).alias("within"),
    )
    indices_df = (
        counts_df.groupBy(stratum_col)
        .agg(F.sum("count").alias("length"))
        .select(
            stratum_col,
            F.explode(
                _sample_distinct_indices(
                    F.col("length"), sample_size, stratum_col, seed
                )
            ).alias("place"),
        )
    )
    enclosing_bucket = F.last("within", ignorenulls=True).over(
        running_window.orderBy("place", F.isnull("within"))
    )
    return (
        bucket_starts_df.unionByName(indices_df, allowMissingColumns=True)
        .select(
            stratum_col,
            "place",
            F.isnull("within").alias("is_drawn"),
            enclosing_bucket.alias("within"),
        )
        .where("is_drawn")
        .groupBy(stratum_col, "within.stretch")
        .agg(F.collect_list(F.col("place") - F.col("within.start")).alias("offsets"))
    )


def _sample_distinct_indices(
    population_size: Column, sample_size: int, stratum_col: str, seed: int
) -> Column:
    """Uniformly sample up to ``sample_size`` distinct indices below ``population_size`` (Bentley and Floyd, 1987)."""

    def add_index(acc: Column, max_index: Column) -> Column:
        index = F.pmod(F.xxhash64(F.lit(seed), stratum_col, max_index), max_index + 1)
        return F.array_append(
            acc, F.when(F.array_contains(acc, index), max_index).otherwise(index)
        )

    max_indices = F.sequence(
        F.greatest(population_size - sample_size, F.lit(0)), population_size - 1
    )
    return F.aggregate(max_indices, F.array().cast("array<bigint>"), add_index)
