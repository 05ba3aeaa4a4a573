"""Column expressions that map upload file names to landing paths and parse the year and month from those paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source file naming convention. The period can appear anywhere in the name, and any two digits match as a month.
UPLOAD_SUFFIX = ".parquet"
UPLOAD_PERIOD_PATTERN = r"yellow_tripdata_([0-9]{4})-([0-9]{2})"


def is_parquet_name(file_name: str = "file_name") -> Column:
    return F.col(file_name).endswith(UPLOAD_SUFFIX)


def landing_path(file_name: str = "file_name") -> Column:
    """Return ``year=YYYY/month=MM/<name>`` relative to the landing root, or null if the name has no year and month."""
    year, month = (
        F.regexp_extract(file_name, UPLOAD_PERIOD_PATTERN, group) for group in (1, 2)
    )
    return F.when(
        year != "", F.format_string("year=%s/month=%s/%s", year, month, file_name)
    )


def file_year(source_file: str = "source_file") -> Column:
    return F.regexp_extract(source_file, "year=([0-9]{4})", 1).try_cast("int")


def file_month(source_file: str = "source_file") -> Column:
    return F.regexp_extract(source_file, "month=([0-9]{2})", 1).try_cast("int")
