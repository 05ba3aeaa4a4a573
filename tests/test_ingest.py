import hashlib
import os
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, records, to_tuples
from tests.trips import (
    EDGE_CASE_FILE_NAMES,
    write_monthly_upload,
    trip,
    build_upload_table,
    replace_column_values,
    write,
)
from tripmill.operators.conform import SchemaError, conform
from tripmill.plans.ingest import ingest, read_landed_months
from tripmill.schema import DROPOFF, PICKUP, SOURCE_COLUMNS
from tripmill.sources import drifting
from tripmill.sources.drifting import BrokenUploadError
from tripmill.sources.landing import (
    RECEIPTS_DIR,
    NoUploadsError,
    land_uploads,
    list_uploads,
)


def run_landing(lake, **options):
    return land_uploads(
        lake.spark, lake.settings.upload_path, lake.settings.landing_path, **options
    )


def count_reader_usage(df) -> tuple[int, int]:
    """Return the number of native Spark scans and Arrow reads in the physical plan."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return plan.count("FileScan"), plan.count("MapInArrow")


def snapshot_files(directory: str | Path) -> dict:
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and RECEIPTS_DIR not in path.parts
    )
    return {
        str(path.relative_to(directory)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in files
    }


def test_landing_partitions_by_first_period_in_file_name(lake, uploads):
    expected_partitions = {
        "yellow_tripdata_2023-01.parquet": "year=2023/month=01",
        "copy of yellow_tripdata_2022-13 (1) 50%.parquet": "year=2022/month=13",
        "yellow_tripdata_2023-05_after_yellow_tripdata_2022-11.parquet": "year=2023/month=05",
        "_yellow_tripdata_2023-02 [a]:b.parquet": "year=2023/month=02",
        "yellow_tripdata_2023-4.parquet": None,
        "Yellow_Tripdata_2023-04.parquet": None,
        "yellow_tripdata_２０２３-04.parquet": None,
    }
    contents = {
        name: name.encode() * index for index, name in enumerate(expected_partitions)
    }
    for name, content in (
        contents | {"notes.txt": b"x", "yellow_tripdata_2023-01.PARQUET": b"x"}
    ).items():
        (uploads / name).write_bytes(content)
    before = snapshot_files(uploads)

    report = {row[0]: row[1:] for row in to_tuples(run_landing(lake))}

    assert report.keys() == expected_partitions.keys()
    for name, partition in expected_partitions.items():
        if partition is None:
            assert report[name] == ("skipped", *[None] * 5)
            continue
        content = contents[name]
        period = (int(partition[5:9]), int(partition[-2:]))
        digest = hashlib.sha256(content).hexdigest()
        assert report[name] == (
            "landed",
            *period,
            f"{partition}/{name}",
            len(content),
            digest,
        )
        assert Path(lake.settings.landing_path, partition, name).read_bytes() == content
    assert len(snapshot_files(lake.settings.landing_path)) == 4
    assert snapshot_files(uploads) == before


def test_landing_rerun_rewrites_only_mismatched_files(lake, uploads):
    for month in ("2023-01", "2023-02"):
        write_monthly_upload(uploads, month, [trip()])
    report = run_landing(lake).toArrow()
    before = snapshot_files(lake.settings.landing_path)
    january, february = sorted(before)
    Path(lake.settings.landing_path, february).write_bytes(
        bytes(len(before[february][0]))
    )

    assert_same_rows(run_landing(lake), report)
    after = snapshot_files(lake.settings.landing_path)
    assert (after[january], after[february][0]) == (
        before[january],
        before[february][0],
    )


def test_landing_raises_without_parquet_files_but_not_when_all_are_skipped(
    lake, uploads
):
    (uploads / "notes.txt").write_text("nothing yet")
    with pytest.raises(NoUploadsError):
        run_landing(lake)
    (uploads / "other.parquet").touch()
    assert [row.status for row in run_landing(lake).collect()] == ["skipped"]


def test_ingest_fails_without_uploads_for_configured_years(lake, uploads):
    write_monthly_upload(uploads, "2022-12", [trip()])
    with pytest.raises(NoUploadsError):
        ingest(lake)
    ingest(lake.with_settings(years=(2022,)))
    assert to_tuples(lake.bronze.read().select("year", "month")) == [(2022, 12)]


def test_ingest_normalizes_schema_drift(lake, uploads):
    rows = [trip("2023-03-12 02:30:00.25", airport_fee=None)] * 2 + [
        trip(None, None, VendorID=None, airport_fee=None)
    ]
    base_table = build_upload_table(rows)
    variants = [
        base_table,
        build_upload_table(
            rows, VendorID=pa.int32(), passenger_count=pa.int64(), mta_tax=pa.float32()
        ),
        base_table.rename_columns([name.upper() for name in SOURCE_COLUMNS]),
        base_table.select(SOURCE_COLUMNS[::-1]).append_column(
            "booking_fee", pa.array([[1.0]] * 3)
        ),
        build_upload_table(
            rows,
            payment_type=pa.uint8(),
            **dict.fromkeys([PICKUP, DROPOFF], pa.timestamp("ns")),
        ),
        build_upload_table(rows, fare_amount=pa.string(), payment_type=pa.float64()),
        replace_column_values(base_table, "airport_fee", [None] * 3),
        replace_column_values(base_table, "total_amount", [Decimal("20.00")] * 3),
        replace_column_values(
            base_table, "store_and_fwd_flag", pa.array(["N"] * 3).dictionary_encode()
        ),
    ]
    for month, table in enumerate(variants, 1):
        write(
            uploads / f"yellow_tripdata_2023-{month:02d}.parquet",
            table,
            row_group_size=2,
        )
    write(
        uploads / "yellow_tripdata_2023-10.parquet",
        base_table,
        use_deprecated_int96_timestamps=True,
    )
    write_monthly_upload(uploads, "2023-11", [])
    write_monthly_upload(uploads, "2022-12", rows)

    ingest(lake)

    bronze_df = lake.bronze.read()
    assert bronze_df.columns == [
        *SOURCE_COLUMNS,
        "source_file",
        "year",
        "month",
        "ingestion_timestamp",
    ]
    assert_same_rows(bronze_df.select(*SOURCE_COLUMNS), build_upload_table(rows * 10))
    assert set(to_tuples(bronze_df.select("source_file", "year", "month"))) == {
        (
            f"year=2023/month={month:02d}/yellow_tripdata_2023-{month:02d}.parquet",
            2023,
            month,
        )
        for month in range(1, 11)
    }
    assert bronze_df.select("ingestion_timestamp").distinct().count() == 1


def test_ingest_preserves_lineage_for_edge_case_names_and_multipart_uploads(
    lake, uploads
):
    for name in EDGE_CASE_FILE_NAMES:
        write(uploads / name, build_upload_table([trip()]))
    multipart_name = "yellow_tripdata_2023-01.parquet"
    for part_name in ("part-0.parquet", "part-1.parquet"):
        write(uploads / multipart_name / part_name, build_upload_table([trip()]))
    (uploads / multipart_name / "_SUCCESS").touch()

    ingest(lake)
    ingest(lake)

    expected = [
        (f"year=2023/month=01/{name}", 2023)
        for name in (*EDGE_CASE_FILE_NAMES, multipart_name, multipart_name)
    ]
    assert sorted(
        to_tuples(lake.bronze.read().select("source_file", "year"))
    ) == sorted(expected)


def test_scan_count_scales_with_distinct_schemas_not_files(lake, uploads, monkeypatch):
    for index in range(12):
        write_monthly_upload(
            uploads,
            f"2023-01 ({index})",
            [trip()],
            passenger_count=pa.int64() if index % 3 else pa.float64(),
        )
    run_landing(lake)
    assert count_reader_usage(read_landed_months(lake, [(2023, 1)])) == (2, 0)

    monkeypatch.setattr(drifting, "TASKS_PER_SCAN", 1)
    batched_df = read_landed_months(lake, [(2023, 1)])
    assert count_reader_usage(batched_df)[0] > 2 and (
        count_reader_usage(batched_df)[1],
        batched_df.count(),
    ) == (0, 12)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        *(({"compression": codec}, (1, 0)) for codec in ("none", "gzip", "zstd")),
        *(({"compression": codec}, (0, 1)) for codec in ("brotli", "lz4")),
        ({"use_byte_stream_split": ["total_amount"], "use_dictionary": False}, (0, 1)),
    ],
    ids=str,
)
def test_reader_is_selected_by_parquet_footer_not_file_size(
    lake, uploads, options, expected
):
    for count in (1, 100_000):
        trips = replace_column_values(
            build_upload_table([trip()]).take([0] * count),
            "total_amount",
            [n**0.5 for n in range(count)],
        )
        write(uploads / f"yellow_tripdata_2023-01_{count}.parquet", trips, **options)
    run_landing(lake)
    df = read_landed_months(lake, [(2023, 1)])
    assert (count_reader_usage(df), df.where("total_amount >= 0").count()) == (
        expected,
        100_001,
    )


def test_landing_rerun_skips_unchanged_files_unless_verify_is_set(lake, uploads):
    path = uploads / write_monthly_upload(uploads, "2023-01", [trip()])
    original_digest = run_landing(lake).first().sha256
    stat = path.stat()
    # Change the content but keep the size and mtime, so only reading the file can detect the change.
    path.write_bytes(bytes(stat.st_size))
    os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    assert run_landing(lake).first().sha256 == original_digest
    assert (
        run_landing(lake, verify=True).first().sha256
        == hashlib.sha256(path.read_bytes()).hexdigest()
    )


def test_multipart_uploads_are_listed_in_parallel(lake, uploads):
    for month in range(1, 7):
        write(
            uploads / f"yellow_tripdata_2023-0{month}.parquet" / "part-0.parquet",
            build_upload_table([]),
        )
    listing_df = list_uploads(lake.spark, lake.settings.upload_path)
    assert (
        listing_df.count() == 6
        and listing_df.select(F.spark_partition_id()).distinct().count() > 1
    )


@pytest.mark.parametrize(
    ("broken", "error", "message"),
    [
        (
            build_upload_table([trip()]).drop_columns("extra"),
            BrokenUploadError,
            "2023-02.*Missing columns: extra",
        ),
        (
            replace_column_values(build_upload_table([trip()]), "extra", [[1.0]]),
            BrokenUploadError,
            "2023-02.*Can't cast",
        ),
        (
            replace_column_values(build_upload_table([trip()]), "extra", ["free"]),
            PySparkException,
            "extra must be double, not free",
        ),
        (None, BrokenUploadError, "2023-02.*Not a readable"),
    ],
    ids=["missing column", "impossible type", "uncastable value", "empty file"],
)
def test_invalid_upload_fails_ingest_and_leaves_bronze_readable(
    lake, uploads, broken, error, message
):
    write_monthly_upload(uploads, "2023-01", [trip()])
    ingest(lake)
    path = uploads / "yellow_tripdata_2023-02.parquet"
    path.touch()
    if broken:
        write(path, broken)
    with pytest.raises(error, match=message):
        ingest(lake)
    assert lake.bronze.read().count() == 1


def test_casts_are_strict_with_ansi_mode_disabled(spark):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", False)
    df = non_ansi_session.createDataFrame(
        replace_column_values(build_upload_table([trip()]), "VendorID", [float("nan")])
    )
    with pytest.raises(PySparkException, match="VendorID must be bigint"):
        records(conform(df))


def test_rejects_case_insensitive_duplicate_columns(spark):
    table = build_upload_table([trip()]).append_column("EXTRA", pa.array([1.0]))
    with pytest.raises(SchemaError, match="more than once: extra"):
        conform(spark.createDataFrame(table))
