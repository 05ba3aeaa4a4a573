"""Pre-ingestion validation and schema drift detection for uploaded files.

The checks take a DataFrame of files with a ``file_name`` column and either a ``content`` or a ``path`` column.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions import lineage
from tripmill.operators.joins import broadcast_if_small
from tripmill.session import materialize
from tripmill.sources import storage
from tripmill.sources.datasets import read_table
from tripmill.sources.footers import column_names, missing_columns, with_footers
from tripmill.sources.manifests import map_files


def detect_type_drift(files: DataFrame) -> DataFrame:
    """Count the readable Parquet files per column and physical type, along with the files missing that column.

    ``drifts`` is true if a column has more than one type, which causes reading the files together to fail.
    """
    footers = with_footers(files.where(lineage.is_parquet_name())).where(
        F.col("error").isNull()
    )
    column_types = F.zip_with(
        column_names(),
        "columns.physical_type",
        lambda name, physical_type: F.struct(
            name.alias("column_name"), physical_type.alias("physical_type")
        ),
    )
    schema_counts = materialize(
        footers.groupBy(
            F.sort_array(F.array_distinct(column_types)).alias("layout")
        ).agg(F.count("*").alias("files"))
    )
    # A file may contain two spellings of a column name with different types; count it only once as having the column.
    is_first_occurrence = (
        F.array_position("layout.column_name", F.col("entry.column_name"))
        == F.col("position") + 1
    )
    type_counts = (
        schema_counts.select("*", F.posexplode("layout").alias("position", "entry"))
        .groupBy("entry.column_name", "entry.physical_type")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum(F.when(is_first_occurrence, F.col("files"))).alias("files_with"),
        )
    )
    column_window = Window.partitionBy("column_name")
    return type_counts.select(
        "column_name",
        "physical_type",
        "file_count",
        (
            schema_counts.agg(F.sum("files")).scalar()
            - F.sum("files_with").over(column_window)
        ).alias("files_without"),
        (F.count("*").over(column_window) > 1).alias("drifts"),
    )


def validate_upload_files(files: DataFrame) -> DataFrame:
    """Return each file's validation ``status`` and the number of files with identical content (``copies``).

    The status is the first reason why ingestion would skip or fail on the file, or ``ok`` if there is none.
    """
    if "content" in files.columns:
        hashed_files = files.withColumn("sha256", F.sha2("content", 256))
    else:
        hashed_files = map_files(
            files,
            lambda file: [{"sha256": storage.sha256(file["path"])}],
            "sha256 string",
        )
    status = (
        F.when(~lineage.is_parquet_name(), "ignored")
        .when(lineage.landing_path().isNull(), "bad_name")
        .when(F.col("error").isNotNull(), "unreadable")
        .when(missing_columns().isNotNull(), "missing_columns")
        .otherwise("ok")
    )
    validation_results = materialize(
        with_footers(hashed_files)
        .withColumn("status", status)
        .select(
            "file_name",
            "status",
            F.when(F.col("status") == "missing_columns", missing_columns()).alias(
                "missing_columns"
            ),
            F.when(
                F.col("status").isin("missing_columns", "ok"), F.col("row_count")
            ).alias("row_count"),
            "sha256",
        )
    )
    checksum_counts = validation_results.groupBy("sha256").agg(
        F.count("*").alias("copies")
    )
    return validation_results.join(broadcast_if_small(checksum_counts), "sha256").drop(
        "sha256"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns differ in physical type across the files in ``raw_uploads``."""
    return detect_type_drift(
        read_table(spark, data_dir, "raw_uploads").select("file_name", "content")
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in ``raw_uploads`` can be ingested, and the reason if not."""
    return validate_upload_files(
        read_table(spark, data_dir, "raw_uploads").select("file_name", "content")
    )
