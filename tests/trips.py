"""Test data builders for trips and uploads. All rows and files are synthetic."""

import math
import random
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.compare import records, run_duckdb_query
from tripmill.operators.curation import CURATION_SQL
from tripmill.schema import CHARGE_COLUMNS, DROPOFF, PICKUP, SOURCE_COLUMNS, TRIP_SCHEMA
from tripmill.sources.tables import Table

at = datetime.fromisoformat

EDGE_CASE_FILE_NAMES = [
    template.format("yellow_tripdata_2023-01") + ".parquet"
    for template in (
        "_{}",
        ".{}",
        "a b+c%20 {}",
        "{} [1] {{x,y}} *?",
        "{}T10:30",
        "year=1999 {}",
        "ü {}",
        "{}#\\+",
    )
]


def trip(
    pickup: str | datetime | None = "2023-02-01 10:00",
    seconds: float | None = 900,
    **changes,
) -> dict:
    """Build a trip record with valid defaults, overriding the columns given in ``changes``."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    end = (
        None
        if seconds is None
        else (start or at("2023-02-01")) + timedelta(seconds=seconds)
    )
    return {
        "VendorID": 1,
        PICKUP: start,
        DROPOFF: end,
        "passenger_count": 1.0,
        "trip_distance": 3.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        **dict.fromkeys(CHARGE_COLUMNS, 0.0),
        "fare_amount": 20.0,
        "total_amount": 20.0,
        "source_file": "year=2023/month=02/daily.parquet",
        "ingestion_timestamp": at("2023-02-02 06:00"),
    } | changes


def to_arrow_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TRIP_SCHEMA))


def create_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows), TRIP_SCHEMA)


def build_upload_table(rows: list[dict], **type_overrides: pa.DataType) -> pa.Table:
    """Build an Arrow table of the trips' source columns, casting those named in ``type_overrides``."""
    table = to_arrow_table(rows).select(SOURCE_COLUMNS)
    return table.cast(
        pa.schema(
            (field.name, type_overrides.get(field.name, field.type))
            for field in table.schema
        )
    )


def replace_column_values(table: pa.Table, column: str, values) -> pa.Table:
    return table.set_column(table.column_names.index(column), column, pa.array(values))


def write(path: Path, table: pa.Table, **options) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        pq.write_table(table, file, **options)
    return path


def write_monthly_upload(
    upload_dir: Path, month: str, rows: list[dict], **type_overrides: pa.DataType
) -> str:
    """Write the trips as a monthly upload file and return the file name."""
    return write(
        upload_dir / f"yellow_tripdata_{month}.parquet",
        build_upload_table(rows, **type_overrides),
    ).name


def get_curated_records(data_dir: str) -> list[dict]:
    return records(
        run_duckdb_query(data_dir, f"WITH {CURATION_SQL} SELECT * FROM kept")
    )


def edge_case_trips() -> list[dict]:
    """Generate trips covering boundary values, nulls, NaN, infinities, signed zeros and duplicates, with none in April."""
    rng = random.Random(7)
    rows = []
    for _ in range(900):
        pickup = datetime(
            2023, rng.choice([1, 2, 3, 5]), rng.randint(1, 28)
        ) + timedelta(
            seconds=rng.randrange(86_400), microseconds=rng.choice([0, 0, 400_000])
        )
        ingested_at = pickup.replace(
            hour=6, minute=0, second=0, microsecond=0
        ) + timedelta(rng.choice([1, 1, 1, 9]))
        fare = rng.choice(
            [
                70.0,
                0.0,
                -12.5,
                *(round(rng.lognormvariate(2.7, 0.8), 2) for _ in range(9)),
            ]
        )
        row = trip(
            pickup,
            rng.choice([-60, 0, 0.7, 30, 59, 60, 200_000, *range(300, 3000, 150)]),
            VendorID=rng.choice([1, 2, 2, 6]),
            passenger_count=rng.choice([0.0, -1.0, 1.0, 1.0, 2.0, 5.0]),
            trip_distance=rng.choice(
                [0.0, -0.0, -0.4, *(round(rng.expovariate(0.3), 2) for _ in range(9))]
            ),
            PULocationID=rng.choice([1, 1, 2, 3, 4, 999]),
            DOLocationID=rng.randint(0, 5),
            payment_type=rng.randint(0, 5),
            store_and_fwd_flag=rng.choice(["N", "n", " N", ""]),
            fare_amount=fare,
            total_amount=round(fare + rng.choice([0, 0, 2.5]), 2),
            source_file=f"year=2023/month={ingested_at:%m}/{ingested_at:%d}.parquet",
            ingestion_timestamp=ingested_at,
        )
        rows.append(
            row | {column: None for column in SOURCE_COLUMNS if rng.random() < 0.03}
        )
    late_lineage = {
        "source_file": "no period here",
        "ingestion_timestamp": at("2023-07-01"),
    }
    edge_cases = [
        trip("2023-01-01 00:00"),
        trip("2022-12-31 23:59:59.999999"),
        trip("2023-05-31 23:59:59.5"),
        trip("2023-06-01 00:00"),
        trip("2003-01-01 08:00"),
        trip("2031-07-04 08:00"),
        trip("2023-03-12 01:55", 4200),
        trip(
            "2023-03-12 02:30",
            600,
            VendorID=7,
            ingestion_timestamp=at("2023-03-12 02:45"),
        ),
        trip("2023-03-11 02:30", 600, VendorID=7),
        trip("2023-01-09 09:00", total_amount=math.nan),
        trip("2023-01-09 09:00", total_amount=math.nan),
        trip("2023-02-09 09:00", total_amount=math.inf, fare_amount=math.inf),
        trip("2023-03-09 09:00", total_amount=250_000.0, trip_distance=1e6),
        trip(
            "2023-05-09 09:00",
            passenger_count=math.nan,
            RatecodeID=math.nan,
            tip_amount=math.nan,
        ),
        trip("2023-05-09 10:00", 30, trip_distance=math.nan, fare_amount=math.nan),
        trip(
            "2023-05-09 11:00", trip_distance=math.inf, PULocationID=-5, VendorID=2**62
        ),
        trip(tolls_amount=0.0),
        trip(tolls_amount=-0.0),
        *[trip() | dict.fromkeys(SOURCE_COLUMNS)] * 2,
    ]
    reversals = [
        row | {"total_amount": -row["total_amount"]}
        for row in rows[40:60]
        if row["total_amount"]
    ]
    return (
        rows
        + edge_cases
        + reversals
        + rows[:20]
        + [row | late_lineage for row in rows[10:30]]
    )


def write_data_dir(data_dir: Path, rows: list[dict]) -> str:
    """Write the trips, a zone lookup and two overlapping versions of an upload, and return the directory path."""
    write(data_dir / "trips.parquet", to_arrow_table(rows), row_group_size=400)
    write(
        data_dir / "tripdata_2023_03.parquet",
        build_upload_table(rows[25:], PULocationID=pa.int32()),
    )
    write(
        data_dir / "tripdata_2023_03_revised.parquet",
        build_upload_table(rows[:-25], payment_type=pa.int32()),
    )
    boroughs = ["Harbour", "Harbour", "harbour ", None]
    zones = {
        "location_id": [1, 2, 3, 4],
        "borough": boroughs,
        "zone_name": list("abcd"),
    }
    write(data_dir / "taxi_zones.parquet", pa.table(zones))
    return str(data_dir)


def corrupt_partition(table: Table, partition: str) -> None:
    """Overwrite a partition's files with zero bytes so that any job that reads them fails."""
    files = list(
        Path(table.location.removeprefix("file:")).glob(f"*/{partition}/part-*")
    )
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_release(table: Table) -> Iterator[None]:
    """Make writes to the table fail after the data files are written but before they are committed."""
    original_write_files = Table.write_files

    def write_then_fail(self: Table, *args):
        folders = original_write_files(self, *args)
        if self.name == table.name:
            raise SimulatedJobFailure(f"Stopped while writing {self.name}")
        return folders

    with mock.patch.object(Table, "write_files", write_then_fail):
        yield
