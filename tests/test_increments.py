from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, to_tuples
from tests.trips import (
    SimulatedJobFailure,
    at,
    write_monthly_upload,
    corrupt_partition,
    stopping_before_release,
    trip,
    build_upload_table,
    write,
)
from tripmill import Lakehouse, OutlierRule, Period
from tripmill.operators.curation import build_silver
from tripmill.plans import increments
from tripmill.plans.curate import write_silver
from tripmill.plans.ingest import ingest
from tripmill.plans.maintenance import compact
from tripmill.plans.outlier_flags import refresh_outliers
from tripmill.plans.publish import publish_monthly_amount
from tripmill.quality.consistency import reconcile_layers
from tripmill.sources.drifting import BrokenUploadError
from tripmill.sources.landing import NoUploadsError
from tripmill.sources.tables import SnapshotDiff, Table


@pytest.fixture
def built(lake, uploads) -> Lakehouse:
    """Build a lakehouse from the January and March uploads.

    March has two out-of-month trips: one shares a date with a January trip, and the other is February's only trip.
    """
    write_monthly_upload(
        uploads, "2022-12", [trip("2022-12-05 08:00"), trip("2023-01-01 00:10")]
    )
    write_monthly_upload(
        uploads,
        "2023-01",
        [trip("2022-12-31 23:00"), trip("2023-01-10 08:00"), trip("2023-01-31 08:00")],
    )
    write_monthly_upload(
        uploads,
        "2023-03",
        [trip("2023-01-31 09:00"), trip("2023-02-28 08:00"), trip("2023-03-05 08:00")],
    )
    ingest(lake)
    write_silver(lake)
    publish_monthly_amount(lake)
    return lake


def assert_matches_full_rebuild(lake: Lakehouse) -> None:
    rebuilt_df = build_silver(lake.bronze.read(), lake.settings.period)
    ignored_columns = ("is_total_amount_outlier", "updated_at")
    assert_same_rows(
        lake.silver.read().drop(*ignored_columns), rebuilt_df.drop(*ignored_columns)
    )


def get_unmodified_partitions(table: Table) -> set[str]:
    return {
        "-".join(folder.partition)
        for folder in table.published().folders
        if folder.release == 1
    }


def test_appending_new_month_is_incremental_and_idempotent(built, uploads):
    april_upload = write_monthly_upload(
        uploads,
        "2023-04",
        [trip("2023-03-05 09:00", total_amount=None), trip("2023-04-02 08:00")],
    )
    increments.append_uploads(built, [april_upload])
    update = increments.update_silver(built)

    assert {row for row in to_tuples(update.by_date()) if row[-1]} == {
        (date(2023, 3, 5), 1, 1, 2, 20.0, True),
        (date(2023, 4, 2), 0, 1, 1, 20.0, True),
    }
    assert len(get_unmodified_partitions(built.silver)) == 4
    assert_matches_full_rebuild(built)

    versions = built.bronze.release_number(), built.silver.release_number()
    increments.append_uploads(built, [april_upload])
    assert increments.update_silver(built).touched_dates == []
    assert (built.bronze.release_number(), built.silver.release_number()) == versions
    with pytest.raises(NoUploadsError, match="2023-09"):
        increments.append_uploads(built, ["yellow_tripdata_2023-09.parquet"])


def test_revision_propagates_to_all_layers_after_job_failure(built, uploads):
    revised_trips = [
        trip("2023-01-31 09:00"),
        trip("2023-03-06 08:00", total_amount=50.0),
        trip("2023-04-01 00:05"),
    ]
    increments.reload_months(
        built,
        [
            write_monthly_upload(
                uploads, "2023-03", revised_trips, payment_type=pa.int32()
            )
        ],
    )
    assert get_unmodified_partitions(built.bronze) == {"2023-1"}

    with stopping_before_release(built.silver), pytest.raises(SimulatedJobFailure):
        increments.update_silver(built)
    assert built.silver.read().count() == 5
    update = increments.update_silver(built)

    expected_dates = [
        "2023-01-31",
        "2023-02-28",
        "2023-03-05",
        "2023-03-06",
        "2023-04-01",
    ]
    assert list(map(str, update.touched_dates)) == expected_dates
    assert get_unmodified_partitions(built.silver) == {"2023-01-10"}
    assert_matches_full_rebuild(built)
    assert sorted(to_tuples(increments.merge_monthly_amount(built))) == [
        (at("2023-01-01"), 20.0, 3, "unchanged"),
        (at("2023-03-01"), 50.0, 1, "updated"),
        (at("2023-04-01"), 20.0, 1, "inserted"),
    ]
    assert {row.action for row in increments.merge_monthly_amount(built).collect()} == {
        "unchanged"
    }


def test_revision_reads_only_affected_silver_partitions(built, uploads):
    corrupt_partition(built.silver, "pickup_date=2023-01-10")
    increments.reload_months(
        built, [write_monthly_upload(uploads, "2023-03", [trip("2023-03-05 09:00")])]
    )
    assert list(map(str, increments.update_silver(built).touched_dates)) == [
        "2023-01-31",
        "2023-02-28",
        "2023-03-05",
    ]


def test_revision_propagates_when_replaced_files_are_unavailable(
    built, uploads, monkeypatch
):
    increments.reload_months(
        built, [write_monthly_upload(uploads, "2023-03", [trip("2023-03-05 09:00")])]
    )
    monkeypatch.setattr(SnapshotDiff, "old_rows", None)
    increments.update_silver(built)
    assert_matches_full_rebuild(built)


def test_silver_update_applies_multiple_bronze_commits(built, uploads):
    increments.append_uploads(
        built, [write_monthly_upload(uploads, "2023-04", [trip("2023-04-02 08:00")])]
    )
    increments.reload_months(
        built, [write_monthly_upload(uploads, "2023-04", [trip("2023-04-03 08:00")])]
    )
    increments.reload_months(built, [write_monthly_upload(uploads, "2023-03", [])])
    increments.append_uploads(
        built,
        [write_monthly_upload(uploads, "2023-01_late", [trip("2023-01-31 08:00")])],
    )
    increments.update_silver(built)
    assert_matches_full_rebuild(built)


def test_invalid_revision_preserves_existing_bronze_partition(built, uploads):
    invalid_path = write(
        uploads / "yellow_tripdata_2023-03.parquet",
        build_upload_table([trip()]).drop_columns("extra"),
    )
    with pytest.raises(BrokenUploadError):
        increments.reload_months(built, [invalid_path.name])
    assert built.bronze.read().where("month = 3").count() == 3


def test_reload_excludes_stale_part_files(lake, uploads):
    name = "yellow_tripdata_2023-03.parquet"
    revisions_dir = Path(f"{uploads}-revised")
    for part_name in ("part-a.parquet", "part-b.parquet"):
        write(uploads / name / part_name, build_upload_table([trip(VendorID=1)]))
    write(
        revisions_dir / name / "part-c.parquet", build_upload_table([trip(VendorID=2)])
    )
    ingest(lake)
    increments.reload_months(lake.with_settings(upload_path=str(revisions_dir)), [name])
    assert to_tuples(lake.bronze.read().select("VendorID")) == [(2,)]


def test_backfill_includes_out_of_month_trips_across_year_boundary(built):
    extended_lake = built.with_settings(
        years=(2022, 2023), period=Period.parse("2022-12-01/2023-06-01")
    )
    monthly_df = increments.backfill(extended_lake)
    assert [row.total_trips for row in monthly_df.collect()] == [2, 4, 1, 1]
    assert get_unmodified_partitions(built.bronze) == {"2023-1", "2023-3"}
    assert_matches_full_rebuild(extended_lake)
    assert [
        row.total_trips for row in increments.backfill(extended_lake).collect()
    ] == [2, 4, 1, 1]


def test_period_change_drops_old_dates_and_adds_new_ones(built):
    shifted_lake = built.with_settings(period=Period.parse("2022-12-31/2023-02-01"))
    increments.update_silver(shifted_lake)
    assert_matches_full_rebuild(shifted_lake)


def test_outlier_refresh_rewrites_only_partitions_with_changed_flags(built, uploads):
    expensive_trips = [
        trip("2023-04-02 08:00", total_amount=30.0),
        trip("2023-04-03 08:00", total_amount=90.0),
    ]
    increments.append_uploads(
        built, [write_monthly_upload(uploads, "2023-04", expensive_trips)]
    )
    increments.update_silver(built)
    start_version = built.silver.release_number()
    flag_column = "is_total_amount_outlier"

    refresh = refresh_outliers(
        built.with_settings(outliers=OutlierRule(0.8, rank_error=0))
    )

    assert (refresh.old_threshold, refresh.new_threshold) == (20.0, 30.0)
    assert to_tuples(refresh.after.where(flag_column).select("total_amount")) == [
        (90.0,)
    ]
    assert built.silver.changes_since(start_version).withdrawn == {("2023-04-02",)}
    assert_same_rows(refresh.after.drop(flag_column), refresh.before.drop(flag_column))


def test_layer_reconciliation_detects_stale_months(built, uploads):
    def get_stale_months() -> set[tuple[str, int]]:
        months = reconcile_layers(built).collect()
        layers = ("silver", "gold")
        return {
            (layer, row.pickup_month.month)
            for row in months
            for layer in layers
            if not row[f"{layer}_is_current"]
        }

    assert get_stale_months() == set()
    revised_trips = [
        trip("2023-01-31 09:00"),
        trip("2023-03-05 08:00", total_amount=20.01),
        trip("2023-04-01 00:05"),
    ]
    increments.reload_months(
        built, [write_monthly_upload(uploads, "2023-03", revised_trips)]
    )
    assert get_stale_months() == {("silver", 2), ("silver", 3), ("silver", 4)}
    increments.update_silver(built)
    assert get_stale_months() == {("gold", 2), ("gold", 3), ("gold", 4)}
    increments.merge_monthly_amount(built)
    assert get_stale_months() == set()


def test_silver_update_is_correct_after_bronze_compaction(built, uploads):
    increments.append_uploads(
        built,
        [write_monthly_upload(uploads, "2023-01_late", [trip("2023-01-10 09:00")])],
    )
    assert compact(built.bronze) == [("2023", "1")]
    increments.update_silver(built)
    assert_matches_full_rebuild(built)
