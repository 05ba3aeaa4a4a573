"""Check that Bronze, Silver and Gold are still consistent after incremental updates, without rebuilding them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.numbers import holds
from tripmill.functions.times import pickup_month
from tripmill.lakehouse import Lakehouse
from tripmill.operators.curation import SILVER_TRIP_COLUMNS, filter_valid_trips

# Half a cent for Gold's rounding, plus a margin for floating-point error that depends on summation order.
_ROUNDING_TOLERANCE = 0.005001


def reconcile_layers(lake: Lakehouse) -> DataFrame:
    """Return each layer's trip count per pickup month, and whether Silver is in sync with Bronze and Gold with Silver.

    Trips are compared using order-independent checksums, so each table is scanned once and no trip rows are shuffled.
    """
    expected_df = (
        filter_valid_trips(lake.bronze.read(), lake.settings.period)
        .groupBy(pickup_month())
        .agg(_checksum().alias("due"))
    )
    actual_df = (
        lake.silver.read()
        .groupBy(pickup_month())
        .agg(_checksum().alias("stored"), F.avg("total_amount").alias("mean"))
    )
    joined_df = expected_df.join(actual_df, "pickup_month", "full").join(
        lake.monthly_amount.read(), "pickup_month", "full"
    )
    silver_mean = F.col("mean")
    gold_mean = F.col("avg_total_amount")
    means_match = silver_mean.eqNullSafe(gold_mean) | holds(
        F.abs(silver_mean - gold_mean) <= _ROUNDING_TOLERANCE
    )
    return joined_df.select(
        "pickup_month",
        F.coalesce("due.trips", F.lit(0)).alias("due_trips"),
        F.coalesce("stored.trips", F.lit(0)).alias("silver_trips"),
        F.coalesce("total_trips", F.lit(0)).alias("gold_trips"),
        F.col("due").eqNullSafe(F.col("stored")).alias("silver_is_current"),
        (F.col("stored.trips").eqNullSafe(F.col("total_trips")) & means_match).alias(
            "gold_is_current"
        ),
    )


def _checksum() -> Column:
    """Return an order-independent checksum of the trips in a group.

    Pairs of duplicates cancel out under XOR, so the top bits of each hash are also summed. Summing the full hashes
    would overflow.
    """
    columns = (*SILVER_TRIP_COLUMNS, "source_file")
    # Spark's hash functions skip nulls, so add null indicators to distinguish (1, null) from (null, 1).
    trip_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.struct(
        F.count("*").alias("trips"),
        F.bit_xor(trip_hash).alias("hash_xor"),
        F.sum(F.shiftright(trip_hash, 44)).alias("hash_sum"),
    )
