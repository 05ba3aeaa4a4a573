"""Outlier-resistant monthly mean of the total amount, using iterative sigma clipping.

The trips are scanned once to build value counts per month. The values that survive clipping always form a contiguous
range, so each iteration only aggregates the counts within one range for each month that has not yet converged.
"""

import math
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.functions.times import first_of_month, pickup_month
from tripmill.operators.curation import filter_valid_trips
from tripmill.operators.ranks import value_counts
from tripmill.session import materialize
from tripmill.sources.datasets import read_trips

_RANGE_SCHEMA = pa.schema(
    {
        "month": pa.date32(),
        **dict.fromkeys(("low", "high", "centre", "unit"), pa.float64()),
        "rounds": pa.int32(),
    }
)

# Squares neither overflow nor underflow while the largest absolute amount is within this factor of the scale (unit).
_SAFE_FACTOR = 2.0**200


@dataclass
class _ClipRange:
    """A month's clipping bounds. Values are shifted by ``centre`` and scaled by ``unit`` for numerical stability."""

    month: date
    low: float
    high: float
    centre: float = 0.0
    unit: float = 1.0
    rounds: int = 0

    def narrow(self, moments: Row, num_stddevs: float) -> bool:
        """Update the state from the moments of the remaining amounts and return whether another iteration is needed."""
        max_abs = max(abs(moments.lowest), abs(moments.highest))
        if max_abs and not 1 / _SAFE_FACTOR < max_abs / self.unit < _SAFE_FACTOR:
            self.centre, self.unit = 0.0, math.ldexp(0.5, math.frexp(max_abs)[1])
            return True
        if moments.lowest == moments.highest:
            return False
        variance = moments.square - moments.offset**2
        mean = (self.centre / self.unit + moments.offset) * self.unit
        needs_recentring = variance < moments.square * 1e-4 and mean != self.centre
        self.centre = mean
        if needs_recentring:
            return True
        max_deviation = num_stddevs * math.sqrt(max(variance, 0.0)) * self.unit
        if (
            mean - max_deviation <= moments.lowest
            and moments.highest <= mean + max_deviation
        ):
            return False
        self.low, self.high = max(self.low, mean - max_deviation), min(
            self.high, mean + max_deviation
        )
        self.rounds += 1
        return True


def compute_sigma_clipped_means(
    valid_trips: DataFrame, num_stddevs: float = 4
) -> DataFrame:
    """Compute each month's mean, dropping amounts over ``num_stddevs`` standard deviations away until convergence."""
    if num_stddevs < 1:
        raise ValueError(
            f"Clipping at under one deviation can discard every total, got {num_stddevs}"
        )
    finite_amounts = valid_trips.where(is_finite("total_amount")).select(
        first_of_month("pickup_date").alias("month"), "total_amount"
    )
    counts = materialize(value_counts(finite_amounts, ["month"], "total_amount"))
    ranges = {
        row.month: _ClipRange(row.month, -math.inf, math.inf)
        for row in counts.select("month").distinct().collect()
    }
    amount = F.col("total_amount")
    frequency = F.col("copies")
    scaled_amount = amount / F.col("unit")
    offset = scaled_amount - F.col("centre") / F.col("unit")
    in_range = amount.between(F.col("low"), F.col("high"))

    def join_ranges(clip_ranges: list[_ClipRange]) -> DataFrame:
        ranges_df = valid_trips.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(map(vars, clip_ranges)), _RANGE_SCHEMA)
        )
        return counts.join(F.broadcast(ranges_df), "month")

    unconverged = list(ranges.values())
    while unconverged:
        moments = (
            join_ranges(unconverged)
            .where(in_range)
            .groupBy("month")
            .agg(
                (F.sum(frequency * offset) / F.sum(frequency)).alias("offset"),
                (F.sum(frequency * offset * offset) / F.sum(frequency)).alias("square"),
                F.min(amount).alias("lowest"),
                F.max(amount).alias("highest"),
            )
        )
        unconverged = [
            ranges[row.month]
            for row in moments.collect()
            if ranges[row.month].narrow(row, num_stddevs)
        ]

    remaining_count = F.sum(F.when(in_range, frequency))
    return (
        join_ranges(list(ranges.values()))
        .groupBy(pickup_month("month"))
        .agg(
            F.sum(frequency).alias("amounts"),
            F.max("rounds").alias("rounds"),
            remaining_count.alias("remaining"),
            (
                F.sum(F.when(in_range, frequency * scaled_amount))
                / remaining_count
                * F.max("unit")
            ).alias("clipped_mean"),
            F.min(F.when(in_range, amount)).alias("lowest_amount"),
            F.max(F.when(in_range, amount)).alias("highest_amount"),
        )
    )


def clipped_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean total amount, sigma-clipped at four standard deviations."""
    return compute_sigma_clipped_means(filter_valid_trips(read_trips(spark, data_dir)))
