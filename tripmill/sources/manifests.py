"""Manifests: DataFrames with one row per file, used to distribute file operations across executors."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FILES_PER_TASK = 500
BYTES_PER_TASK = 256 << 20
_ROWS_PER_BATCH = 10_000


def map_files(
    files_df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    columns_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Flat-map ``func`` over the rows. Each dict it yields sets the ``columns_ddl`` columns on a copy of the input row."""
    added_schema = StructType.fromDDL(columns_ddl)
    schema = StructType(
        [
            *(
                field
                for field in files_df.schema
                if field.name not in {*drop, *added_schema.names}
            ),
            *added_schema,
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            file | result
            for batch in batches
            for file in batch.to_pylist()
            for result in func(file)
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.mapInArrow(process_batches, schema)


class ManifestStats(NamedTuple):
    """A manifest's file count, total size in bytes and number of part files."""

    files: int
    size_bytes: int
    pieces: int = 0

    def tasks(self, spark: SparkSession) -> int:
        """Return a task count high enough to use every core and to limit the files and bytes per task."""
        parallelism = min(self.files, spark.sparkContext.defaultParallelism)
        return max(
            1,
            parallelism,
            math.ceil(self.files / FILES_PER_TASK),
            math.ceil(self.size_bytes / BYTES_PER_TASK),
        )


def compute_manifest_stats(files_df: DataFrame) -> ManifestStats:
    return ManifestStats(
        *files_df.agg(
            F.count("*"), F.coalesce(F.sum("size_bytes"), F.lit(0)), F.count("piece")
        ).first()
    )


def repartition_by_workload(
    files_df: DataFrame, stats: ManifestStats | None = None
) -> DataFrame:
    """Repartition a manifest by the count and size of its files. Spark would only consider the manifest's own size."""
    stats = stats or compute_manifest_stats(files_df)
    return files_df.repartition(
        max(1, min(stats.tasks(files_df.sparkSession), stats.files))
    )
