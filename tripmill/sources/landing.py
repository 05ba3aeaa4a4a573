"""List uploads and copy them unchanged into the landing zone, partitioned by year and month.

An upload is a single file or a directory of part files, as written by Spark. A manifest has one row per file:
``file_name`` is the upload's name, ``piece`` the part file's name if any, and ``path`` and ``size_bytes`` describe the
file itself. Listing runs in tasks, because Spark's file sources skip empty files and unusual names that must be reported.

Each landed file has a small JSON *receipt* with a Spark-readable name. Receipts let reruns skip reading unchanged
files, and let streaming jobs discover every file regardless of its name.
"""

import hashlib
import logging
from collections.abc import Collection, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import lineage
from tripmill.functions.lineage import UPLOAD_SUFFIX
from tripmill.session import materialize, qualify_path
from tripmill.sources import storage
from tripmill.sources.manifests import (
    ManifestStats,
    map_files,
    repartition_by_workload,
    compute_manifest_stats,
)

log = logging.getLogger(__name__)

Month = tuple[int, int]

# Lists the part files of a landed upload's latest version, so that stale parts from earlier versions are not read.
_PART_MANIFEST_FILE = "_pieces.json"

RECEIPTS_DIR = "_receipts"
RECEIPT_SCHEMA = "source_file string, piece string, size_bytes bigint"


class NoUploadsError(ValueError):
    """Raised when a job finds nothing to load, which more often indicates a wrong path than a month without trips."""


def list_uploads(
    spark: SparkSession, upload_path: str, suffix: str = UPLOAD_SUFFIX
) -> DataFrame:
    """Return a manifest of the uploads whose names end in ``suffix``, with their landing paths and partitions."""
    return route_uploads(
        _list_files(spark, qualify_path(spark, upload_path), [""], suffix).drop(
            "folder"
        )
    )


def route_uploads(files_df: DataFrame) -> DataFrame:
    """Add each upload's ``source_file``, ``year`` and ``month``. All three are null if its name has no year and month."""
    return with_period(files_df.withColumn("source_file", lineage.landing_path()))


def with_period(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        {"year": lineage.file_year(), "month": lineage.file_month()}
    )


def land_files(
    files_df: DataFrame,
    landing_path: str,
    stats: ManifestStats | None = None,
    verify: bool = False,
) -> DataFrame:
    """Copy a manifest's routable files to the landing zone, and return a manifest of the copies with their ``sha256``.

    Reruns are idempotent: copies that already match their source are skipped. If the size and modification time of
    both files still match the receipt, checksums are compared only when ``verify`` is set.
    """
    root = qualify_path(files_df.sparkSession, landing_path)
    routable_df = files_df.where(F.col("source_file").isNotNull())
    stats = stats or compute_manifest_stats(routable_df)
    pending_df = routable_df.withColumns(
        {"original": F.col("path"), "path": landed_path(root)}
    )
    copy_fn = partial(_copy_file, root, verify)
    landed_df = materialize(
        map_files(
            repartition_by_workload(pending_df, stats),
            copy_fn,
            "size_bytes bigint, sha256 string",
        )
    )
    if stats.pieces:
        multipart_uploads_df = landed_df.where(
            F.col("piece").isNotNull()
        ).dropDuplicates(["source_file"])
        map_files(
            repartition_by_workload(multipart_uploads_df),
            _count_upload_parts,
            "pieces bigint",
        ).count()
    return landed_df.drop("original")


def landed_path(root: str) -> Column:
    return F.concat_ws("/", F.lit(root), "source_file", "piece")


def land_uploads(
    spark: SparkSession, upload_path: str, landing_path: str, verify: bool = False
) -> DataFrame:
    """Land all uploads in a directory, and report each ``.parquet`` upload as landed or skipped."""
    uploads_df = list_uploads(spark, upload_path)
    unroutable_name = F.when(F.col("source_file").isNull(), F.col("file_name"))
    aggregates = (
        F.count("*"),
        F.sum("size_bytes"),
        F.count("piece"),
        F.count(unroutable_name),
        F.min(unroutable_name),
    )
    *stats, skipped_count, example_name = uploads_df.agg(*aggregates).first()
    if not stats[0]:
        raise NoUploadsError(f"{upload_path} holds no {UPLOAD_SUFFIX} file")
    if skipped_count:
        log.warning(
            "Skipped %d upload(s) with no period in the name, such as %r",
            skipped_count,
            example_name,
        )
    landed_df = land_files(
        uploads_df, landing_path, ManifestStats(*stats), verify
    ).select(
        "file_name",
        F.lit("landed").alias("status"),
        "year",
        "month",
        F.concat_ws("/", "source_file", "piece").alias("landing_path"),
        "size_bytes",
        "sha256",
    )
    skipped_df = uploads_df.where(F.col("source_file").isNull()).select(
        "file_name", F.lit("skipped").alias("status")
    )
    return landed_df.unionByName(skipped_df, allowMissingColumns=True)


def list_landed_months(
    spark: SparkSession, landing_path: str, years: Collection[int]
) -> list[Month]:
    """List the landing zone's ``(year, month)`` partitions for the given years."""
    root = qualify_path(spark, landing_path)
    return sorted(
        (year, int(entry.base_name.removeprefix("month=")))
        for year in set(years)
        for entry in storage.list_directory(f"{root}/year={year:04d}")
        if entry.base_name.startswith("month=") and not entry.is_file
    )


def month_folder(year: int, month: int) -> str:
    return f"year={year:04d}/month={month:02d}/"


def list_landed(
    spark: SparkSession, landing_path: str, months: Collection[Month]
) -> DataFrame:
    """Return a manifest of the landed files for the given months, with ``source_file``, ``year`` and ``month``."""
    files_df = _list_files(
        spark,
        qualify_path(spark, landing_path),
        [month_folder(*month) for month in set(months)],
    )
    return with_period(
        files_df.withColumn("source_file", F.concat("folder", "file_name")).drop(
            "folder"
        )
    )


def write_missing_receipts(
    spark: SparkSession, landing_path: str, years: Collection[int]
) -> None:
    """Backfill receipts for files in the given years that were added to the landing zone without ``land_files``."""
    root = qualify_path(spark, landing_path)

    def write_receipt(file: dict) -> Iterator[dict]:
        if not storage.exists(receipt_path := _receipt_path(root, file)):
            storage.write_json(
                receipt_path,
                {name: file[name] for name in ("source_file", "piece", "size_bytes")},
            )
            yield {"receipt": receipt_path}

    map_files(
        repartition_by_workload(
            list_landed(spark, root, list_landed_months(spark, root, years))
        ),
        write_receipt,
        "receipt string",
    ).count()


def _list_files(
    spark: SparkSession, root: str, folders: Sequence[str], suffix: str = UPLOAD_SUFFIX
) -> DataFrame:
    """List each folder in a single task, then repartition the multipart uploads to list their part files in parallel."""

    def list_folder(row: dict) -> Iterator[dict]:
        folder = f"{root}/{row['folder']}"
        for upload in storage.list_directory(folder.rstrip("/")):
            if (name := upload.base_name).endswith(suffix):
                yield {
                    "file_name": name,
                    "path": folder + name,
                    "size_bytes": upload.size if upload.is_file else None,
                }

    def list_parts(upload: dict) -> Iterator[dict]:
        for part_name, info in _list_upload_parts(upload["path"]).items():
            yield {
                "piece": part_name,
                "path": f"{upload['path']}/{part_name}",
                "size_bytes": info.size,
            }

    columns_ddl = "piece string, path string, size_bytes bigint"
    is_folder = F.col("size_bytes").isNull()
    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    uploads_df = materialize(
        map_files(folders_df, list_folder, f"file_name string, {columns_ddl}")
    )
    if not (multipart_count := uploads_df.where(is_folder).count()):
        return uploads_df
    parts_df = map_files(
        repartition_by_workload(
            uploads_df.where(is_folder), ManifestStats(multipart_count, 0)
        ),
        list_parts,
        columns_ddl,
    )
    return materialize(uploads_df.where(~is_folder).unionByName(parts_df))


def _list_upload_parts(upload_dir: str) -> dict[str, FileInfo]:
    files = {
        entry.base_name: entry
        for entry in storage.list_directory(upload_dir)
        if entry.is_file
    }
    if _PART_MANIFEST_FILE in files:
        return {
            name: files[name]
            for name in storage.read_json(f"{upload_dir}/{_PART_MANIFEST_FILE}")
        }
    return {
        name: entry for name, entry in files.items() if not name.startswith(("_", "."))
    }


def _count_upload_parts(piece: dict) -> Iterator[dict]:
    source_dir, target_dir = (
        piece[column].rpartition("/")[0] for column in ("original", "path")
    )
    part_names = sorted(_list_upload_parts(source_dir))
    storage.write_json(f"{target_dir}/{_PART_MANIFEST_FILE}", part_names)
    yield {"pieces": len(part_names)}


def _receipt_path(root: str, file: dict) -> str:
    path_hash = hashlib.sha256(
        f"{file['source_file']}/{file['piece'] or ''}".encode()
    ).hexdigest()
    return f"{root}/{RECEIPTS_DIR}/{file['year']:04d}/{path_hash}.json"


def _copy_file(root: str, verify: bool, file: dict) -> Iterator[dict]:
    source_path = file["original"]
    target_path = file["path"]
    receipt_path = _receipt_path(root, file)
    previous_receipt = receipt = (
        storage.read_json(receipt_path) if storage.exists(receipt_path) else {}
    )
    source_version = storage.get_file_version(source_path)
    if verify or previous_receipt.get("versions") != [
        source_version,
        storage.get_file_version(target_path),
    ]:
        digest = (
            storage.sha256(target_path)
            if storage.size(target_path) == file["size_bytes"]
            else None
        )
        if digest is None or digest != storage.sha256(source_path):
            digest = storage.write(target_path, storage.read_chunks(source_path))
        receipt = {
            "source_file": file["source_file"],
            "piece": file["piece"],
            "size_bytes": storage.size(target_path),
            "sha256": digest,
            "versions": [source_version, storage.get_file_version(target_path)],
        }
    if receipt != previous_receipt:
        storage.write_json(receipt_path, receipt)
    yield {"size_bytes": receipt["size_bytes"], "sha256": receipt["sha256"]}
