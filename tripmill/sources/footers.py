"""Read Parquet footer metadata on the executors. A corrupt file produces a row with ``error`` set."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripmill.schema import SOURCE_COLUMNS
from tripmill.sources import storage
from tripmill.sources.manifests import map_files

CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, ValueError)

# The Parquet codecs that Spark reads reliably (it fails on large LZ4 pages), and the one encoding it doesn't support.
_SPARK_CODECS = {"GZIP", "SNAPPY", "UNCOMPRESSED", "ZSTD"}
_UNSUPPORTED_ENCODING = "BYTE_STREAM_SPLIT"

_FOOTER_COLUMNS = """
    error string, row_count bigint, row_groups int,
    columns array<struct<name: string, physical_type: string, spark_type: string, needs_arrow: boolean>>
"""


def with_footers(files_df: DataFrame) -> DataFrame:
    """Add ``row_count``, ``row_groups``, ``columns`` and ``error`` to files given by ``path`` or by ``content``."""

    def read_footer(file: dict) -> Iterator[dict]:
        # Failing to open a file doesn't mean it is corrupt, so let the task fail and Spark retry it.
        with (
            pa.BufferReader(file["content"])
            if "content" in file
            else storage.open_file(file["path"])
        ) as source:
            try:
                footer = _parse_footer(pq.ParquetFile(source))
            except CORRUPT_FILE_ERRORS as error:
                footer = _error_record(error)
        yield footer

    return map_files(files_df, read_footer, _FOOTER_COLUMNS, drop=["content"])


def column_names() -> Column:
    """Return the lowercase column names from a file's footer."""
    return F.expr("transform(columns, c -> lower(c.name))")


def source_column_names() -> Column:
    """Return the lowercase source column names as a sorted array."""
    return F.split(
        F.lit(",".join(sorted(name.lower() for name in SOURCE_COLUMNS))), ","
    )


def missing_columns() -> Column:
    """Return the source columns missing from a file's footer, sorted and comma-separated, or null if there are none."""
    missing = F.array_except(source_column_names(), column_names())
    return F.nullif(F.array_join(missing, ","), F.lit(""))


def _error_record(error: Exception) -> dict:
    return {"error": str(error).strip() or type(error).__name__}


def _parse_footer(parquet_file: pq.ParquetFile) -> dict:
    physical_types = {
        column.path: column.physical_type for column in parquet_file.schema
    }
    row_groups = map(
        parquet_file.metadata.row_group, range(parquet_file.num_row_groups)
    )
    arrow_only_columns = {
        chunk.path_in_schema
        for row_group in row_groups
        for chunk in map(row_group.column, range(row_group.num_columns))
        if chunk.compression not in _SPARK_CODECS
        or _UNSUPPORTED_ENCODING in chunk.encodings
    }
    columns = []
    for field in parquet_file.schema_arrow:
        column = {
            "name": field.name,
            "physical_type": physical_types.get(field.name, "GROUP"),
        }
        column |= _to_spark_type(field.type)
        column["needs_arrow"] |= field.name in arrow_only_columns
        columns.append(column)
    return {
        "row_count": parquet_file.metadata.num_rows,
        "row_groups": parquet_file.num_row_groups,
        "columns": columns,
    }


def _to_spark_type(source_type: pa.DataType) -> dict:
    """Map an Arrow type to a compatible Spark type, and flag whether Arrow must cast the values first."""
    if pa.types.is_dictionary(source_type):
        return _to_spark_type(source_type.value_type)
    target_type = source_type
    if pa.types.is_timestamp(source_type) and source_type.unit == "ns":
        target_type = pa.timestamp("us", source_type.tz)
    elif pa.types.is_unsigned_integer(source_type):
        target_type = pa.decimal128(20, 0)
    elif pa.types.is_float16(source_type):
        target_type = pa.float32()
    elif pa.types.is_null(source_type) or pa.types.is_string_view(source_type):
        target_type = pa.string()
    try:
        spark_type = from_arrow_type(
            target_type, prefer_timestamp_ntz=True
        ).simpleString()
    except TypeError:
        spark_type = None
    return {"spark_type": spark_type, "needs_arrow": target_type != source_type}
