"""Helpers for unpivoting a wide row of aggregates into long-format report rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def labeled_struct_array(
    label_field: str, rows: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Build an array with one struct per key of ``rows``, holding the key as ``label_field`` followed by its columns.

    The columns may be aggregates, so a single table scan can compute every report row. Use ``inline`` to explode them.
    """
    return F.array(
        *(
            F.struct(
                F.lit(key).alias(label_field),
                *(column.alias(name) for name, column in columns.items())
            )
            for key, columns in rows.items()
        )
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
