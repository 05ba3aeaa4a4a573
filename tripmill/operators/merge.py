"""Merge (upsert) newly computed metric rows into existing ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import run_timestamp


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    delete_condition: Column | None = None,
) -> DataFrame:
    """Return one row per key in either input, with the merge ``action`` to apply to ``target``.

    ``target`` has the columns of ``source`` plus ``updated_at``, which is preserved for ``unchanged`` rows. A target
    row missing from ``source`` is ``deleted`` if its keys match ``delete_condition``, and ``unchanged`` otherwise.
    """
    value_columns = [column for column in source.columns if column not in keys]
    join_key = F.struct(*keys).alias("key")
    old = F.col("old")
    new = F.col("new")
    joined = (
        target.select(join_key, F.struct(*value_columns).alias("old"), "updated_at")
        .join(
            source.select(join_key, F.struct(*value_columns).alias("new")),
            "key",
            "full",
        )
        .select("key.*", old, new, "updated_at")
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(
            new.isNull()
            & (F.lit(False) if delete_condition is None else delete_condition),
            "deleted",
        )
        .when(new.isNull() | (old == new), "unchanged")
        .otherwise("updated")
    )
    return joined.select(
        *keys,
        *(F.coalesce(new, old)[column].alias(column) for column in value_columns),
        F.when(action == "unchanged", F.col("updated_at"))
        .otherwise(run_timestamp())
        .alias("updated_at"),
        action.alias("action"),
    )
