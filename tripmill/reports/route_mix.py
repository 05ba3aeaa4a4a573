"""Mix-adjusted monthly mean total amount, which separates price changes from shifts in the route mix.

Amounts are fitted by least squares to a two-way fixed effects model (route + month). Given the month effects, a route's
effect is its mean residual, so Spark partials out the routes, leaving one equation per month (Frisch-Waugh-Lovell).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.functions.times import first_of_month, pickup_month
from tripmill.operators.curation import filter_valid_trips
from tripmill.reports.routes import filter_known_routes
from tripmill.schema import ROUTE_KEY
from tripmill.settings import PERIOD, Period
from tripmill.sources.datasets import read_trips


def compute_mix_adjusted_means(
    valid_trips: DataFrame, period: Period = PERIOD
) -> DataFrame:
    """Compute each month's mean total amount, both unadjusted and adjusted to the route mix of the whole period.

    ``adjusted_amount`` is null for every month unless shared routes connect all months, since the months aren't
    comparable otherwise.
    """
    equations = sorted(_build_month_equations(valid_trips, period).collect())
    month_indices = [period.months.index(row.month) for row in equations]
    trip_counts = np.array([row.records for row in equations], dtype=np.int64)
    revenue = np.array([row.takings for row in equations])
    overlap_weights = np.array(
        [
            [row.shared[month_index] for month_index in month_indices]
            for row in equations
        ]
    )

    adjusted_means = [None] * len(equations)
    if equations and _is_connected(overlap_weights > 0):
        # Effects are identified only up to a constant, so fix the first month's at 0 and restore the overall mean after.
        residual_sums = np.array([row.excess for row in equations])
        month_effects = np.append(
            0.0,
            np.linalg.solve(
                (np.diag(trip_counts) - overlap_weights)[1:, 1:], residual_sums[1:]
            ),
        )
        adjusted_means = (
            month_effects
            + (revenue.sum() - trip_counts @ month_effects) / trip_counts.sum()
        )

    result_columns = {
        "month": pa.array([row.month for row in equations], pa.date32()),
        "records": trip_counts,
        "avg_total_amount": revenue / trip_counts,
        "adjusted_amount": pa.array(adjusted_means, pa.float64()),
    }
    result = valid_trips.sparkSession.createDataFrame(pa.table(result_columns))
    return result.select(
        pickup_month("month"), "records", "avg_total_amount", "adjusted_amount"
    )


def mix_adjusted_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean total amount with the route mix held constant."""
    return compute_mix_adjusted_means(filter_valid_trips(read_trips(spark, data_dir)))


def _build_month_equations(valid_trips: DataFrame, period: Period) -> DataFrame:
    """Build the normal equations, one row per month.

    ``excess`` is the month's sum of residuals from the route means, and ``shared`` holds its route overlap weight with
    each month of the period.
    """
    trip_count = F.col("trips")
    revenue = F.col("takings")
    route_month_totals = (
        filter_known_routes(valid_trips)
        .where(is_finite("total_amount") & period.contains("pickup_date"))
        .groupBy(*ROUTE_KEY, first_of_month("pickup_date").alias("month"))
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("takings"))
    )
    route_window = Window.partitionBy(*ROUTE_KEY)
    route_trip_count = F.sum(trip_count).over(route_window)
    month_shares = [
        F.sum(F.when(F.col("month") == month, trip_count).otherwise(0)).over(
            route_window
        )
        / route_trip_count
        for month in period.months
    ]
    return (
        route_month_totals.withColumns(
            {
                "route_mean": F.sum(revenue).over(route_window) / route_trip_count,
                "shares": F.array(*month_shares),
            }
        )
        .groupBy("month")
        .agg(
            F.sum(trip_count).alias("records"),
            F.sum(revenue).alias("takings"),
            F.sum(revenue - trip_count * F.col("route_mean")).alias("excess"),
            F.array(
                *(
                    F.sum(trip_count * F.col("shares")[i])
                    for i in range(len(period.months))
                )
            ).alias("shared"),
        )
    )


def _is_connected(adjacency: np.ndarray) -> bool:
    reachable = adjacency[0]
    for _ in adjacency:
        reachable = adjacency[reachable].any(axis=0)
    return bool(reachable.all())
