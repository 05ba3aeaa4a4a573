"""Pack documents into fixed-capacity shards using best-fit decreasing, co-locating documents of the same group."""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.arrays import sizes_to_offsets
from tripmill.llm.best_fit import best_fit_decreasing, find_balanced_capacity
from tripmill.llm.frames import content_hash, store, with_prefix_sums, text_or_empty

# The range join from groups to rank ranges runs as an equi-join on pages of 2 ** _PAGE_BITS ranks.
_PAGE_BITS = 8


def pack_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within it.

    Pass either ``capacity``, in bytes per shard, to keep the shard count low, or the number of ``shards``, to balance
    their sizes. Rows with the same ``group`` (by default, the same text) get adjacent slots in one shard. A group that
    exceeds the capacity gets its own shard, and some shards stay empty if there are fewer groups than shards.

    The result is identical to placing the groups sequentially, largest first. Spark computes group sizes and ranks, and
    bin packing uses only the histogram of group sizes. The histogram has fewer than sqrt(2 * bytes) rows of 16 bytes,
    regardless of the number of documents.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one separator), ``text_crc32``, ``shard`` and ``slot``. A null text
    or group is treated as an empty string. Equal-sized groups are ordered by hash. Every row gets a slot, even with a
    null or duplicate id. Other columns are ignored, and empty input returns no rows.
    """
    if (capacity is None) == (shards is None) or (
        shards if capacity is None else capacity
    ) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    text = text_or_empty().cast("binary")
    group_key = content_hash(
        text if group is None else F.coalesce(group.cast("string"), F.lit(""))
    )
    size = F.octet_length(text).cast("long") + 1
    rows = store(
        docs.select(
            "doc_id",
            size.alias("size"),
            F.crc32(text).alias("text_crc32"),
            group_key.alias("group"),
        )
    )
    group_sizes = store(rows.groupBy("group").agg(F.sum("size").alias("bytes")))

    histogram = (
        group_sizes.groupBy("bytes")
        .count()
        .toArrow()
        .sort_by([("bytes", "descending")])
    )
    sizes = histogram["bytes"].to_numpy()
    counts = histogram["count"].to_numpy()
    shard_ranges = _build_shard_ranges(
        docs.sparkSession,
        sizes,
        counts,
        capacity or find_balanced_capacity(sizes, counts, shards),
    )
    group_shards = (
        with_prefix_sums(group_sizes, [], [F.desc("bytes"), "group"], rank=F.lit(1))
        .withColumn("page", F.shiftright("rank", _PAGE_BITS))
        .join(shard_ranges, "page")
        .where(F.col("rank").between(F.col("first"), F.col("last")))
    )
    sharded = store(
        rows.join(group_shards.select("group", "rank", "shard"), "group").drop("group")
    )
    with_slots = with_prefix_sums(
        sharded, ["shard"], ["rank", "doc_id", "text_crc32"], slot=F.lit(1)
    )
    return with_slots.select("doc_id", "size", "text_crc32", "shard", "slot")


def _build_shard_ranges(
    spark: SparkSession, sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> DataFrame:
    """Return the rank ranges (``first`` to ``last``) assigned to each ``shard``, one row per overlapping ``page``."""
    placements = groupby(best_fit_decreasing(sizes, counts, capacity), itemgetter(0))
    shard_ids, range_sizes = np.fromiter(
        ((shard, sum(n for _, n in run)) for shard, run in placements), (np.int64, 2)
    ).T
    offsets = sizes_to_offsets(range_sizes)
    ranges = pa.table(
        {
            "shard": shard_ids.astype(np.int32),
            "first": offsets[:-1],
            "last": offsets[1:] - 1,
        }
    )
    pages = F.sequence(
        F.shiftright("first", _PAGE_BITS), F.shiftright("last", _PAGE_BITS)
    )
    return (
        spark.createDataFrame(ranges).withColumn("page", F.explode(pages)).hint("merge")
    )
