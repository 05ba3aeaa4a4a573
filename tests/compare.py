"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB must not use them to skip rows or fold predicates.
    connection.execute(
        "SET disabled_optimizers = 'filter_pushdown,statistics_propagation'"
    )
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in records(result)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order can vary.
    """
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_counts, expected_counts = (
        Counter(tuple(map(_sort_key, row)) for row in to_tuples(table))
        for table in (actual, expected)
    )
    extra_rows = sorted((actual_counts - expected_counts).elements())
    missing_rows = sorted((expected_counts - actual_counts).elements())
    assert len(extra_rows) == len(
        missing_rows
    ), f"Surplus rows {extra_rows[:3]}, lacking rows {missing_rows[:3]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_within_rank_error(
    value: float | None, values: list[float], quantile: float, rank_error: float
) -> None:
    """Assert that ``value`` occurs in ``values`` at a rank within ``rank_error`` of ``quantile``."""
    if not values:
        assert value is None
        return
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * count), 1)
    assert (
        value
        in sorted_values[min_rank - 1 : math.ceil((quantile + rank_error) * count)]
    )


def get_numeric_values(rows: list[dict], column: str) -> list[float]:
    return [
        row[column]
        for row in rows
        if row[column] is not None and not math.isnan(row[column])
    ]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _is_close(one: tuple, other: tuple) -> bool:
    if isinstance(one[-1], float) and isinstance(other[-1], float):
        return math.isclose(one[-1], other[-1], rel_tol=1e-9, abs_tol=1e-12)
    return one == other
