"""Duplicate detection. Trips have no primary key, so a record is identified by all of its source columns.

Duplicates are partially aggregated before the shuffle, so a heavily duplicated record doesn't cause task skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.conform import conform
from tripmill.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from tripmill.sources.datasets import read_table, read_trips


def find_duplicate_records(trips: DataFrame) -> DataFrame:
    """Return each duplicated record with its occurrence count, source file count, and first and last ingestion time."""
    return (
        trips.groupBy(*SOURCE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
        .where(F.col("copies") > 1)
    )


def diff_upload_versions(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Return the records whose count differs between two versions of an upload, ignoring stored type differences."""
    combined = (
        conform(old_trips)
        .withColumn("is_new", F.lit(False))
        .union(conform(new_trips).withColumn("is_new", F.lit(True)))
    )
    return (
        combined.groupBy(*SOURCE_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_copies"),
            F.count_if("is_new").alias("new_copies"),
        )
        .where(F.col("old_copies") != F.col("new_copies"))
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated trip records. Curation doesn't deduplicate, so they affect the metrics."""
    return find_duplicate_records(read_trips(spark, data_dir))


def delivery_diff(
    spark: SparkSession,
    data_dir: str,
    old_table: str = "tripdata_2023_03",
    new_table: str = "tripdata_2023_03_revised",
) -> DataFrame:
    """Return the records deleted and inserted by a revised monthly upload. An updated trip appears as one of each."""
    return diff_upload_versions(
        read_table(spark, data_dir, old_table), read_table(spark, data_dir, new_table)
    )


DUPLICATE_RECORDS_SQL = f"""
SELECT {", ".join(SOURCE_COLUMNS)}, count(*) AS copies, count(DISTINCT source_file) AS file_count,
    min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM trips GROUP BY ALL HAVING copies > 1
"""

CONFORMED_COLUMNS_SQL = ", ".join(
    f"{field.name}::{field.dataType.simpleString().removesuffix('_ntz')} AS {field.name}"
    for field in SOURCE_SCHEMA
)

UPLOAD_DIFF_SQL = f"""
WITH sides AS (
    SELECT {CONFORMED_COLUMNS_SQL}, false AS is_new FROM tripdata_2023_03
    UNION ALL SELECT {CONFORMED_COLUMNS_SQL}, true FROM tripdata_2023_03_revised
)
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM sides GROUP BY ALL HAVING old_copies <> new_copies
"""
