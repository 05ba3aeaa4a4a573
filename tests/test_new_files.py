import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import to_tuples
from tests.trips import (
    SimulatedJobFailure,
    write_monthly_upload,
    stopping_before_release,
    trip,
    build_upload_table,
    replace_column_values,
    write,
)
from tripmill.plans.ingest import ingest
from tripmill.plans.new_files import handled_files, load_new_files


def loaded(lake) -> list[tuple]:
    return sorted(
        to_tuples(lake.bronze.read().select("VendorID", "month", "loaded_in_run"))
    )


def test_each_file_is_loaded_once_on_first_discovery(lake, uploads):
    assert load_new_files(lake).isEmpty()
    assert loaded(lake) == []
    write_monthly_upload(uploads, "2023-01_a", [trip(VendorID=1)] * 2)
    load_new_files(lake)
    write_monthly_upload(uploads, "2023-01_a", [trip(VendorID=9)])
    write_monthly_upload(uploads, "2023-01_b", [trip(VendorID=1)] * 2)
    write_monthly_upload(
        uploads, "2023-13", [trip(VendorID=2)], passenger_count=pa.int64()
    )
    assert load_new_files(lake).count() == 2
    assert load_new_files(lake).isEmpty()
    assert loaded(lake) == [(1, 1, 2), (1, 1, 2), (1, 1, 3), (1, 1, 3), (2, 13, 3)]
    assert lake.bronze.read().select("ingestion_timestamp").distinct().count() == 2


def test_invalid_files_are_fully_quarantined_with_reason(lake, uploads):
    def upload_path(name: str):
        return uploads / f"yellow_tripdata_2023-01_{name}.parquet"

    table = build_upload_table([trip(), trip()])
    write(upload_path("text"), replace_column_values(table, "extra", ["1.5", None]))
    write(upload_path("value"), replace_column_values(table, "extra", ["1.5", "free"]))
    write(upload_path("type"), replace_column_values(table, "extra", [[1.0], [2.0]]))
    write(upload_path("column"), table.drop_columns(["VendorID", "extra"]))
    write(upload_path("piece") / "part-0.parquet", table)
    (upload_path("piece") / "part-1.parquet").touch()
    # Simulate corruption by overwriting the first data pages while leaving the footer intact.
    valid_bytes = write(upload_path("pages"), table).read_bytes()
    upload_path("pages").write_bytes(
        valid_bytes[:4] + b"\xff" * 100 + valid_bytes[104:]
    )
    valid_bytes = write(upload_path("brotli"), table, compression="brotli").read_bytes()
    upload_path("brotli").write_bytes(
        valid_bytes[:4] + b"\xff" * 100 + valid_bytes[104:]
    )
    valid_bytes = write(upload_path("half"), table, row_group_size=1).read_bytes()
    second_group_offset = (
        pq.read_metadata(pa.BufferReader(valid_bytes))
        .row_group(1)
        .column(0)
        .dictionary_page_offset
    )
    upload_path("half").write_bytes(
        valid_bytes[:second_group_offset]
        + b"\xff" * 100
        + valid_bytes[second_group_offset + 100 :]
    )

    entries = {row.file_name: row for row in load_new_files(lake).collect()}

    assert entries.pop(upload_path("text").name).status == "loaded"
    assert {row.status for row in entries.values()} == {"quarantined"}
    for name, reason in {
        "value": "uncastable value in extra",
        "type": "unusable schema",
        "column": "missing columns: extra,vendorid",
        "piece": "unreadable",
        "pages": "unreadable",
        "brotli": "unreadable",
        "half": "unreadable: 1 row(s)",
    }.items():
        assert entries[upload_path(name).name].reason.startswith(reason)
    assert [row.extra for row in lake.bronze.read().orderBy("extra").collect()] == [
        None,
        1.5,
    ]
    assert load_new_files(lake).isEmpty()


@pytest.mark.parametrize("stopped", ["file_ledger", "bronze"])
def test_files_are_loaded_exactly_once_after_job_failure(lake, uploads, stopped):
    write_monthly_upload(uploads, "2023-01", [trip()])
    load_new_files(lake)
    write_monthly_upload(uploads, "2023-02", [trip()])
    with stopping_before_release(
        lake.table(getattr(lake.settings.tables, stopped))
    ), pytest.raises(SimulatedJobFailure):
        load_new_files(lake)
    assert loaded(lake) == (
        [(1, 1, 1)] if stopped == "bronze" else [(1, 1, 1), (1, 2, 2)]
    )
    assert to_tuples(handled_files(lake).select("run", "status")) == [(1, "loaded")]
    load_new_files(lake)
    assert loaded(lake) == [(1, 1, 1), (1, 2, 2)]
    assert sorted(to_tuples(handled_files(lake).select("run", "status"))) == [
        (1, "loaded"),
        (2, "loaded"),
    ]


def test_large_brotli_file_loads_alongside_default_codec_file(lake, uploads):
    large_table = replace_column_values(
        build_upload_table([trip()]).take([0] * 100_000),
        "total_amount",
        [n**0.5 for n in range(100_000)],
    )
    write(
        uploads / "yellow_tripdata_2023-01.parquet", large_table, compression="brotli"
    )
    write_monthly_upload(uploads, "2023-02", [trip()])
    assert [row.status for row in load_new_files(lake).collect()] == ["loaded"] * 2
    assert lake.bronze.read().count() == 100_001


def test_retry_quarantined_loads_repaired_file_once(lake, uploads):
    (uploads / "yellow_tripdata_2023-01.parquet").touch()
    load_new_files(lake)
    write_monthly_upload(uploads, "2023-01", [trip()])
    assert [load_new_files(lake, retry_quarantined=True).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert loaded(lake) == [(1, 1, 2)]


def test_file_is_deferred_until_its_year_is_configured(lake, uploads):
    write_monthly_upload(uploads, "2022-12", [trip()])
    assert [row.status for row in load_new_files(lake).collect()] == ["deferred"]
    extended_lake = lake.with_settings(years=(2022, 2023))
    assert [row.status for row in load_new_files(extended_lake).collect()] == ["loaded"]
    assert load_new_files(extended_lake).isEmpty()
    assert loaded(lake) == [(1, 12, 2)]


def test_rejects_bronze_table_not_tracked_by_ledger(lake, uploads):
    write_monthly_upload(uploads, "2023-01", [trip()])
    ingest(lake)
    with pytest.raises(ValueError, match="built by another job"):
        load_new_files(lake)
