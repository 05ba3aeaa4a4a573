"""Skew-resistant running totals and quantiles that stay distributed when one group holds most of the rows."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_number, number_or_null
from tripmill.functions.reshape import alias_columns
from tripmill.session import coalesce_to_cluster_size, materialize

# Merging quantile sketches adds some error, so they are built this many times more accurate than requested.
_SKETCH_MARGIN = 5

# A KLL sketch of size k has a rank error of roughly 1/k. Sketches are sized with an 8x safety margin.
_KLL_MARGIN = 8
_KLL_SIZES = range(200, 65_536)

_BUCKETS_PER_LOG_UNIT = 1024


def approx_quantiles(
    column: str, quantiles: float | Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate expression for the column's approximate quantiles, accurate to within ``rank_error``."""
    return F.percentile_approx(
        number_or_null(column), quantiles, math.ceil(_SKETCH_MARGIN / rank_error)
    )


def kll_sketch(column: str, rank_error: float) -> Column:
    """Return an aggregate expression for a compact KLL sketch of the column, which can be stored and merged later."""
    sketch_size = max(math.ceil(_KLL_MARGIN / rank_error), _KLL_SIZES.start)
    if sketch_size not in _KLL_SIZES:
        raise ValueError(f"No compact sketch can keep a rank error of {rank_error}")
    return F.kll_sketch_agg_double(number_or_null(column), sketch_size)


def log_scale_bucket(column: str) -> Column:
    """Return a log-scale bucket index that is monotonic in the value. Buckets have a relative width of about 0.1%."""
    return F.signum(column) * F.floor(F.log1p(F.abs(column)) * _BUCKETS_PER_LOG_UNIT)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    weights: Sequence[str],
    bucket_filter: Column | None = None,
) -> DataFrame:
    """For each weight column ``w``, add its cumulative sum (``running_w``) and total (``total_w``) within the group.

    ``df`` must have one row per group and ``order_col`` value, and ``bucket`` must be non-decreasing in ``order_col``.
    Cumulative sums are computed per bucket and offset by the preceding buckets' total, so no task sorts a whole group.

    ``bucket_filter`` limits the result to matching buckets. It can reference ``total_w``, and the running totals at
    the start and end of the bucket as ``before_w`` and ``through_w``.
    """
    bucketed = materialize(
        df.withColumn("place", F.struct(*keys, bucket.alias("bucket")))
    )
    group_window = Window.partitionBy(F.col("place").withField("bucket", F.lit(0)))
    cumulative = {
        w: F.sum(w).over(group_window.orderBy("place.bucket")) for w in weights
    }
    offsets = {f"before_{w}": cumulative[w] - F.col(w) for w in weights} | {
        f"through_{w}": cumulative[w] for w in weights
    }
    bucket_totals = (
        bucketed.groupBy("place")
        .agg(*(F.sum(w).alias(w) for w in weights))
        .select(
            "place",
            *alias_columns(offsets),
            *(F.sum(w).over(group_window).alias(f"total_{w}") for w in weights),
        )
        .where(F.lit(True) if bucket_filter is None else bucket_filter)
    )
    running_window = (
        Window.partitionBy("place")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{w}": F.col(f"before_{w}") + F.sum(w).over(running_window)
        for w in weights
    }
    return (
        bucketed.join(bucket_totals, "place")
        .withColumns(running_totals)
        .drop("place", *offsets)
    )


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences of each value per group as ``copies``, excluding nulls and NaN."""
    numeric_values = df.where(is_number(column)).select(*keys, column)
    return (
        coalesce_to_cluster_size(numeric_values)
        .groupBy(*keys, column)
        .agg(F.count("*").alias("copies"))
    )


def quantile_from_counts(
    counts: DataFrame, keys: Sequence[str], column: str, quantile: float
) -> DataFrame:
    """Compute each group's size (``records``) and exact ``quantile`` from the output of ``value_counts``.

    The quantile is the value at rank ceil(quantile * records).
    """
    fraction = Fraction(quantile).limit_denominator(100_000)

    def reaches_rank(cumulative_col: str) -> Column:
        return (
            F.col(cumulative_col) * fraction.denominator
            >= F.col("total_copies") * fraction.numerator
        )

    is_target_bucket = reaches_rank("through_copies") & (
        (F.col("before_copies") == 0) | ~reaches_rank("before_copies")
    )
    ranked = with_running_totals(
        counts, keys, column, log_scale_bucket(column), ["copies"], is_target_bucket
    )
    record_count = F.coalesce(F.max("total_copies"), F.lit(0)).alias("records")
    return (
        ranked.where(reaches_rank("running_copies"))
        .groupBy(*keys)
        .agg(record_count, F.min(column).alias("quantile"))
    )


def exact_quantile(
    df: DataFrame, keys: Sequence[str], column: str, quantile: float
) -> DataFrame:
    """Compute the exact quantile per group.

    Avoids Spark's ``percentile_disc``, which holds all of a group's values in one task's memory.
    """
    return quantile_from_counts(value_counts(df, keys, column), keys, column, quantile)
