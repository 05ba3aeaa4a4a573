"""Readers for landed files with schema drift.

A single scan can't read a column that is INT64 in one file and DOUBLE in another. Files are therefore grouped by footer
schema and each group is read with its own schema, so the query plan grows with the number of schemas, not of files.

Spark's native reader handles any file size and count. Only files with a name, type, codec or encoding that Spark
doesn't support fall back to Arrow, which decodes them one row group at a time.
"""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tripmill.operators.conform import SchemaError, conform, try_conform
from tripmill.schema import SOURCE_SCHEMA
from tripmill.session import materialize, overriding
from tripmill.sources import storage
from tripmill.sources.datasets import literal_path
from tripmill.sources.footers import (
    CORRUPT_FILE_ERRORS,
    missing_columns,
    source_column_names,
    with_footers,
)
from tripmill.sources.manifests import ManifestStats, repartition_by_workload

# Each scan covers the paths from this many footer-reading tasks, which caps it at tens of thousands of paths.
TASKS_PER_SCAN = 100

# Spark skips names that start with a dot or an underscore or end in ``._COPYING_``, and a name that starts with
# ``year=`` is indistinguishable from the partition directory. Hadoop rejects colons.
_SPARK_UNREADABLE_PATH_PATTERN = r"/([._]|year=)|:|\._COPYING_\z"
_SOURCE_FILE_FIELD = StructField("source_file", StringType())


class BrokenUploadError(ValueError):
    """Raised when a landed file can't be loaded."""


@dataclass(frozen=True)
class _SchemaGroup:
    """Files that share a source column schema and a reader. Only Spark's native reader needs ``paths``."""

    files: DataFrame
    layout: list[Row] | None
    paths: list[str]
    load: ManifestStats
    example: str

    @property
    def schema(self) -> StructType:
        if self.layout is None:
            raise SchemaError("Not a readable Parquet file")
        if unsupported_columns := [
            column.name for column in self.layout if column.spark_type is None
        ]:
            raise SchemaError(
                f"Columns of a type that Spark lacks: {', '.join(unsupported_columns)}"
            )
        return StructType.fromDDL(
            f"struct<{', '.join(f'{field.name}: {field.spark_type}' for field in self.layout)}>"
        )

    def read(self, skip_damage: bool = False) -> DataFrame:
        """Read the source columns with their stored types, and add ``source_file``."""
        return self._scan(skip_damage) if self.paths else self._decode(skip_damage)

    def _scan(self, skip_damage: bool) -> DataFrame:
        spark = self.files.sparkSession
        reader = spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", skip_damage
        )
        # Limit file listing parallelism. By default, Spark launches one task per path when given many paths.
        with overriding(
            spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": self.load.tasks(
                    spark
                )
            },
        ):
            df = reader.parquet(*map(literal_path, self.paths))
        relative_path = F.concat(
            F.lit("year="), F.substring_index("_metadata.file_path", "/year=", -1)
        )
        encoded_path = F.substring_index(relative_path, "/", 3)
        decoded_path = F.url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B")))
        source_file = F.when(
            F.col("source_file").contains("%"), decoded_path
        ).otherwise(F.col("source_file"))
        return df.withColumn("source_file", encoded_path).withColumn(
            "source_file", source_file
        )

    def _decode(self, skip_damage: bool) -> DataFrame:
        arrow_schema = to_arrow_schema(self.schema)

        def decode_row_groups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch.to_pylist()):
                with storage.open_file(split["path"]) as source, suppress(
                    *CORRUPT_FILE_ERRORS if skip_damage else ()
                ):
                    parquet_file = pq.ParquetFile(
                        source, coerce_int96_timestamp_unit="us"
                    )
                    for records in parquet_file.iter_batches(
                        row_groups=[split["row_group"]], columns=arrow_schema.names
                    ):
                        records = records.select(arrow_schema.names).cast(
                            arrow_schema, safe=False
                        )
                        yield records.append_column(
                            "source_file",
                            pa.repeat(split["source_file"], records.num_rows),
                        )

        row_group = F.explode(F.sequence(F.lit(0), F.col("row_groups") - 1)).alias(
            "row_group"
        )
        splits_df = self.files.where(F.col("row_count") > 0).select(
            "path", "source_file", row_group
        )
        num_tasks = self.load.tasks(self.files.sparkSession)
        return splits_df.repartition(num_tasks).mapInArrow(
            decode_row_groups, StructType([*self.schema, _SOURCE_FILE_FIELD])
        )


def read_footers(files: DataFrame, stats: ManifestStats | None = None) -> DataFrame:
    """Read and checkpoint the footers of a manifest of landed files, for ``read_files`` or ``try_read_files``."""
    layout = F.sort_array(
        F.filter(
            "columns",
            lambda column: F.array_contains(
                source_column_names(), F.lower(column["name"])
            ),
        )
    )
    has_readable_path = ~F.concat_ws("/", "source_file", "piece").rlike(
        _SPARK_UNREADABLE_PATH_PATTERN
    )
    is_scannable = has_readable_path & ~F.array_contains(layout["needs_arrow"], True)
    scan_id = F.floor(F.spark_partition_id() / TASKS_PER_SCAN)
    derived_columns = {
        "layout": layout,
        "scannable": is_scannable,
        "scan": scan_id,
        "missing_columns": missing_columns(),
    }
    footers_df = with_footers(repartition_by_workload(files, stats)).withColumns(
        derived_columns
    )
    group_key = F.sha2(F.to_json(F.struct("layout", "scannable", "scan")), 256)
    return materialize(
        footers_df.withColumn("group", group_key).drop("columns", "scan")
    )


def read_files(files: DataFrame) -> DataFrame:
    """Read the files from ``read_footers`` into the source schema, plus ``source_file``. Duplicates are preserved."""
    group_dfs = []
    for group in _group_by_schema(files):
        try:
            group_dfs.append(conform(group.read(), keep=["source_file"]))
        except SchemaError as error:
            raise BrokenUploadError(
                f"Can't load {group.load.files} file(s) like {group.example}. {error}"
            ) from error
    return (
        reduce(DataFrame.unionByName, group_dfs)
        if group_dfs
        else _empty_trips_df(files.sparkSession)
    )


def try_read_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checkpoint all readable rows of the files from ``read_footers``, and report the files that failed.

    Returns the trips, as ``read_files`` does, and the ``source_file`` and ``reason`` of each upload that was not fully
    read. Validation runs on the checkpointed rows themselves, so a file that passes can't fail later.
    """
    unreadable_reason = F.concat(F.lit("unreadable: "), "error")
    reason = F.coalesce(
        unreadable_reason, F.concat(F.lit("missing columns: "), "missing_columns")
    )
    group_dfs = [try_conform(_empty_trips_df(files.sparkSession), keep=["source_file"])]
    for group in _group_by_schema(files.where(reason.isNull())):
        try:
            group_dfs.append(
                try_conform(group.read(skip_damage=True), keep=["source_file"])
            )
        except SchemaError as error:
            group_dfs.append(
                group.files.select(
                    "source_file", F.lit(f"unusable schema: {error}").alias("failure")
                )
            )
    staged_df = materialize(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), group_dfs)
    )

    expected_counts_df = files.select(
        "source_file", reason.alias("failure"), F.col("row_count").alias("lacking")
    )
    mismatch_reason = F.when(
        F.sum("lacking") != 0,
        F.format_string("unreadable: %d row(s) can't be decoded", F.sum("lacking")),
    )
    grouped_by_file = expected_counts_df.union(
        staged_df.select("source_file", "failure", F.lit(-1))
    ).groupBy("source_file")
    failed_df = grouped_by_file.agg(
        F.coalesce(F.min("failure"), mismatch_reason).alias("reason")
    ).where(F.col("reason").isNotNull())
    return staged_df.where(F.col("failure").isNull()).drop("failure"), failed_df


def _group_by_schema(files: DataFrame) -> list[_SchemaGroup]:
    paths = F.sort_array(F.collect_list(F.when(F.col("scannable"), F.col("path"))))
    groups_df = files.groupBy("group", "layout").agg(
        paths, F.count("*"), F.sum("size_bytes"), F.min("source_file")
    )
    return [
        _SchemaGroup(
            files.where(F.col("group") == group_key),
            layout,
            paths,
            ManifestStats(count, size_bytes),
            example,
        )
        for group_key, layout, paths, count, size_bytes, example in groups_df.collect()
    ]


def _empty_trips_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], StructType([*SOURCE_SCHEMA, _SOURCE_FILE_FIELD])
    ).limit(0)
