import math
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tests.trips import (
    write_monthly_upload,
    create_trips_df,
    edge_case_trips,
    corrupt_partition,
    trip,
)
from tripmill.plans import increments
from tripmill.plans.full_run import run_all
from tripmill.plans.migration import MigrationError, count_changed_rows, migrate
from tripmill.sources.tables import Table


def get_file_formats(lake) -> list[str]:
    tables = (lake.bronze, lake.silver, lake.monthly_amount, lake.hourly_passengers)
    return [
        " ".join({file.rpartition(".")[2] for file in table.read().inputFiles()})
        for table in tables
    ]


def test_jobs_write_and_update_tables_in_configured_format(lake, uploads):
    lake = lake.with_settings(table_format="orc")
    name = write_monthly_upload(uploads, "2023-05", [trip("2023-05-01 10:00")])
    run_all(lake)
    increments.reload_months(
        lake,
        [
            write_monthly_upload(uploads, "2023-05", [trip("2023-05-02 10:00")] * 2),
            name,
        ],
    )
    assert increments.update_silver(lake).after.count() == 2
    assert get_file_formats(lake) == ["orc"] * 4


def test_migration_fails_on_row_loss_and_rerun_migrates_only_remaining_tables(
    lake, uploads
):
    write_monthly_upload(uploads, "2023-05", edge_case_trips()[880:])
    run_all(lake)
    expected_silver = lake.silver.read().toArrow()
    write_files = Table.write_files
    orc_lake = lake.with_settings(table_format="orc")

    def write_with_silver_deduplicated(self, df, *args):
        return write_files(
            self, df.distinct() if self.name == lake.silver.name else df, *args
        )

    with mock.patch.object(
        Table, "write_files", write_with_silver_deduplicated
    ), pytest.raises(MigrationError, match="lose or gain"):
        migrate(orc_lake)
    assert get_file_formats(lake) == ["orc", "parquet", "parquet", "parquet"]
    migrate(orc_lake)
    assert (get_file_formats(lake), lake.bronze.release_number()) == (["orc"] * 4, 2)
    assert_same_rows(lake.silver.read(), expected_silver)


def test_silver_update_is_noop_after_migration(lake, uploads):
    write_monthly_upload(uploads, "2023-05", [trip("2023-05-01 10:00")])
    run_all(lake)
    migrate(lake.with_settings(table_format="orc"))
    assert increments.update_silver(lake).touched_dates == []


def test_migration_does_not_rescan_source_or_target_files(spark, lake):
    lake.bronze.replace(
        create_trips_df(spark, [trip(), trip(), trip(None, total_amount=math.nan)]),
        ["VendorID"],
    )
    write_files = Table.write_files

    def write_and_corrupt_source_files(self, *args):
        source_files = list(
            Path(self.location.removeprefix("file:")).glob("*/VendorID=1/part-*")
        )
        folders = write_files(self, *args)
        assert source_files
        for file in source_files:
            file.write_bytes(bytes(file.stat().st_size))
        return folders

    with mock.patch.object(Table, "write_files", write_and_corrupt_source_files):
        summary_df = migrate(lake.with_settings(table_format="orc"))
    corrupt_partition(lake.bronze, "VendorID=1")
    assert to_tuples(summary_df) == [("bronze", "orc", 3, 40.0, 0)]


@pytest.mark.parametrize(
    ("totals", "amount"),
    [
        ([], None),
        ([None, None, math.nan], None),
        ([2.5, 2.5, -0.0, None, math.nan, -math.inf], 5.0),
    ],
    ids=["empty", "no number", "odd"],
)
@pytest.mark.parametrize("partition_by", [[], ["zone"]], ids=["whole", "partitioned"])
def test_migration_rerun_returns_same_summary(
    spark, lake, totals, amount, partition_by
):
    df = spark.createDataFrame(
        [(None, None, total) for total in totals],
        "zone int, `a.b` int, total_amount double",
    )
    lake.bronze.replace(df, partition_by)
    first_summary_df, rerun_summary_df = (
        migrate(lake.with_settings(table_format="orc")) for _ in range(2)
    )
    assert to_tuples(first_summary_df) == [("bronze", "orc", len(totals), amount, 0)]
    assert_same_rows(rerun_summary_df, first_summary_df)


@pytest.mark.parametrize(
    ("spoil", "changed"),
    [
        (lambda df: df.fillna(0.0), 2),
        (lambda df: df.dropna(), 1),
        (lambda df: df.where(F.lit(False)), 3),
    ],
    ids=["value", "row", "all rows"],
)
def test_migration_rejects_mismatched_copy_and_reports_changed_row_count(
    spark, lake, spoil, changed
):
    lake.bronze.replace(create_trips_df(spark, [trip(), trip(), trip(tip_amount=None)]))
    write_files = Table.write_files
    faulty_write_patch = mock.patch.object(
        Table,
        "write_files",
        lambda self, df, *args: write_files(self, spoil(df), *args),
    )
    with faulty_write_patch, pytest.raises(
        MigrationError, match=f"lose or gain {changed} row"
    ):
        migrate(lake.with_settings(table_format="orc"))
    assert (lake.bronze.published().file_format, lake.bronze.read().count()) == (
        "parquet",
        3,
    )


@pytest.mark.parametrize(
    ("new", "changed"),
    [
        ([(math.nan, 2.0), (None, 1.0)], 0),
        ([(1.0, None), (math.nan, 2.0)], 2),
        ([(None, 1.0)] * 3, 3),
        ([], 2),
    ],
)
def test_changed_row_count_sums_removed_and_added_rows(spark, new, changed):
    dfs = (
        spark.createDataFrame(rows, "a double, b double")
        for rows in ([(None, 1.0), (math.nan, 2.0)], new)
    )
    assert count_changed_rows(*dfs) == changed
