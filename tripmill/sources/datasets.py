"""Readers for a data directory with one Parquet file or directory per table, named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from tripmill.schema import TRIP_SCHEMA


def literal_path(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its stored schema."""
    return spark.read.parquet(literal_path(table_path(data_dir, table)))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ingested trips. The explicit schema avoids a schema inference job."""
    return spark.read.schema(TRIP_SCHEMA).parquet(
        literal_path(table_path(data_dir, "trips"))
    )
