"""Column profiling for trips: summary statistics, cardinality estimates, quantiles and frequent values."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripmill.functions.numbers import is_number
from tripmill.functions.reshape import labeled_struct_array, alias_columns
from tripmill.functions.times import fast_to_date, first_of_month, pickup_month
from tripmill.operators.curation import CURATION_SQL, filter_valid_trips
from tripmill.operators.joins import with_group_aggregates
from tripmill.operators.ranks import kll_sketch, value_counts
from tripmill.schema import MEASURE_COLUMNS, SOURCE_COLUMNS, SOURCE_SCHEMA
from tripmill.session import coalesce_to_cluster_size, materialize, overriding
from tripmill.sources.datasets import read_trips

PROFILED_COLUMNS = tuple(
    f.name
    for f in SOURCE_SCHEMA
    if isinstance(f.dataType, NumericType) and f.name != "VendorID"
)

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
_HLL_REGISTER_BITS = 14

# Maximum segment sketches (about 60 KB each) a task holds in memory before falling back to sort-based aggregation.
_MAX_SEGMENTS = 2048


def profile_numeric_columns(
    trips: DataFrame,
    group_col: str = "VendorID",
    columns: Sequence[str] = PROFILED_COLUMNS,
) -> DataFrame:
    """Compute null, zero and negative counts, min, max and mean per column and group. Min, max and mean ignore NaN."""

    def build_stats(name: str) -> dict[str, Column]:
        value = F.col(name)
        non_nan_value = F.nanvl(F.col(name).cast("double"), F.lit(None))
        return {
            "records": F.count("*"),
            "null_count": F.count("*") - F.count(value),
            "zero_count": F.count_if(value == 0),
            "negative_count": F.count_if(value < 0),
            "min_value": F.min(non_nan_value),
            "max_value": F.max(non_nan_value),
            "mean_value": F.avg(non_nan_value),
        }

    wide_stats = trips.groupBy(group_col).agg(
        *(F.struct(*alias_columns(build_stats(name))).alias(name) for name in columns)
    )
    return wide_stats.unpivot(
        group_col, list(columns), "column_name", "figures"
    ).select(group_col, "column_name", "figures.*")


def estimate_cardinalities(
    trips: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, per load month and overall (``all``).

    A jump in cardinality indicates a new code, and a drop indicates a column that has collapsed to fewer values. The
    overall estimate is the union of the monthly HyperLogLog sketches.
    """
    load_month = first_of_month(fast_to_date("ingestion_timestamp")).alias("loaded")
    hashed_cols = [
        F.when(F.isnotnull(column), F.xxhash64(column)).alias(column)
        for column in columns
    ]
    agg_exprs = {
        column: {
            "filled": F.count(column),
            "sketch": F.hll_sketch_agg(column, _HLL_REGISTER_BITS),
        }
        for column in columns
    }
    monthly_sketches = (
        coalesce_to_cluster_size(trips.select(load_month, *hashed_cols))
        .groupBy("loaded")
        .agg(labeled_struct_array("column_name", agg_exprs).alias("columns"))
        .select(
            F.substring(F.col("loaded").cast("string"), 1, 7).alias("loaded"),
            F.inline("columns"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "load_month", F.explode(F.array("loaded", F.lit("all")))
        )
        .groupBy("load_month", "column_name")
        .agg(
            F.sum("filled").alias("filled"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        )
    )


def estimate_segment_quantiles(
    valid_trips: DataFrame,
    percentiles: Sequence[int] = (50, 75, 95),
    rank_error: float = 0.01,
) -> DataFrame:
    """Estimate amount, distance and duration percentiles per pickup zone and payment type, in columns like ``p50``.

    By default Spark falls back to sort-based aggregation beyond 128 groups per task. These sketches are small enough
    to hold in memory for every segment at once, so the threshold is raised.
    """
    group_keys = ("PULocationID", "payment_type")
    agg_exprs = {
        measure: {
            "records": F.count_if(is_number(measure)),
            "sketch": kll_sketch(measure, rank_error),
        }
        for measure in MEASURE_COLUMNS
    }
    quantile_cols = {
        f"p{p}": F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100))
        for p in percentiles
    }
    sketches = (
        coalesce_to_cluster_size(valid_trips)
        .groupBy(*group_keys)
        .agg(labeled_struct_array("measure", agg_exprs).alias("rows"))
    )
    non_empty_sketches = sketches.select(*group_keys, F.inline("rows")).where(
        F.col("records") > 0
    )
    with overriding(
        valid_trips.sparkSession,
        {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": _MAX_SEGMENTS},
    ):
        return materialize(non_empty_sketches.withColumns(quantile_cols).drop("sketch"))


def find_frequent_totals(
    valid_trips: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find total amounts that occur in at least ``min_share`` of a month's trips, e.g. flat fares and meter defaults.

    Amounts are whole cents with low cardinality, so they are counted directly and ``estimated_trips`` is exact.
    """
    counts = value_counts(
        valid_trips.select(pickup_month(), "total_amount"),
        ["pickup_month"],
        "total_amount",
    )
    return (
        with_group_aggregates(counts, ["pickup_month"], amounts=F.sum("copies"))
        .where(
            F.col("copies") * min_share.denominator
            >= F.col("amounts") * min_share.numerator
        )
        .select(
            "pickup_month",
            "total_amount",
            F.col("copies").alias("estimated_trips"),
            "amounts",
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric source columns per vendor, before cleaning."""
    return profile_numeric_columns(read_trips(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each source column, per load month and overall."""
    return estimate_cardinalities(read_trips(spark, data_dir))


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of valid trips per pickup zone and payment type."""
    return estimate_segment_quantiles(filter_valid_trips(read_trips(spark, data_dir)))


def frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amounts that occur in at least 1 in 200 of a month's valid trips."""
    return find_frequent_totals(filter_valid_trips(read_trips(spark, data_dir)))


NUMERIC_PROFILE_SQL = f"""
WITH cells AS (
    SELECT VendorID, unnest({list(PROFILED_COLUMNS)}) AS column_name, unnest([{", ".join(PROFILED_COLUMNS)}]) AS value FROM trips
)
SELECT VendorID, column_name, count(*) AS records, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    min(value) FILTER (NOT isnan(value)) AS min_value, max(value) FILTER (NOT isnan(value)) AS max_value,
    avg(value) FILTER (NOT isnan(value)) AS mean_value
FROM cells GROUP BY ALL
"""

FREQUENT_TOTALS_SQL = f"""
WITH {CURATION_SQL}
SELECT pickup_month, total_amount, count(*) AS estimated_trips,
    (sum(count(*)) OVER (PARTITION BY pickup_month))::BIGINT AS amounts
FROM kept WHERE NOT isnan(total_amount) GROUP BY pickup_month, total_amount
QUALIFY 200 * estimated_trips >= amounts
"""
