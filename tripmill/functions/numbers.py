"""Numeric column expressions that handle null, NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_number(column: str) -> Column:
    """Return true for values that are neither null nor NaN. Spark sorts NaN above every number, so quantiles must exclude it."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def is_finite(column: str) -> Column:
    return F.col(column).isNotNull() & (F.abs(column) < math.inf)


def number_or_null(column: str) -> Column:
    return F.when(is_number(column), F.col(column))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, matching filter semantics."""
    return F.coalesce(condition, F.lit(False))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to a range. Null maps to the lower bound and NaN to the upper bound."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded half up to two decimals, or null if the denominator is 0."""
    return F.round(F.try_divide(numerator * 100, denominator), 2)


def rounded_sql(expression: str) -> str:
    """Return DuckDB SQL matching Spark's ``round(x, 2)``, which rounds a double's decimal representation (1.005 becomes 1.01)."""
    return f"coalesce(round(try_cast(({expression})::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, {expression})"
