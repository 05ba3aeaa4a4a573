"""Null-safe joins and join hints that never broadcast a DataFrame of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.reshape import alias_columns
from tripmill.session import materialize

MAX_BROADCAST_ROWS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality. Each join key appears once in the output."""
    key_aliases = {key: f"right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a join input and mark it for broadcast if it has at most ``max_rows`` rows. Assumes narrow rows."""
    materialized = materialize(rows)
    return with_join_hint(materialized, materialized.count(), max_rows)


def with_join_hint(
    rows: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is at most ``max_rows``, else a sort-merge join. Assumes narrow rows."""
    return F.broadcast(rows) if row_count <= max_rows else rows.hint("merge")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this doesn't require a whole group in one task.

    ``rows`` is materialized because it is read twice, so it should already be aggregated.
    """
    materialized = materialize(rows)
    return null_safe_join(
        materialized, materialized.groupBy(*keys).agg(*alias_columns(aggregates)), keys
    )
