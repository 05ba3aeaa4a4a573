from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import (
    assert_same_rows,
    get_numeric_values,
    records,
    run_duckdb_query,
    to_tuples,
)
from tests.trips import (
    SimulatedJobFailure,
    write_monthly_upload,
    get_curated_records,
    stopping_before_release,
    trip,
)
from tripmill import Lakehouse, Period
from tripmill.operators.curation import SILVER_SQL
from tripmill.plans.curate import curate, curate_silver
from tripmill.plans.full_run import run_all, summarize_run
from tripmill.plans.ingest import ingest
from tripmill.quality.audits import silver_flag_audit, silver_preview

EXPECTED_ANSWERS = {
    ("monthly_amount", "2023-01", 15.0, 2),
    ("monthly_amount", "2023-05", 0.0, 2),
    ("hourly_passenger", "07", 3.0, 1),
}
NONDETERMINISTIC_COLUMNS = ["is_total_amount_outlier", "updated_at"]


@pytest.fixture
def delivered(lake, uploads) -> Lakehouse:
    write_monthly_upload(
        uploads,
        "2023-01",
        [trip("2023-01-05 09:00", total_amount=10.0), trip("2023-01-05 09:00", 0)],
    )
    may_trips = [
        trip("2023-05-02 07:10", passenger_count=3.0),
        trip("2023-05-02 07:20", passenger_count=None, total_amount=-20.0),
    ]
    write_monthly_upload(
        uploads,
        "2023-05",
        [trip("2023-01-31 23:50"), *may_trips],
        passenger_count=pa.int64(),
    )
    return lake


def allowed_outlier_counts(valid_rows: list[dict]) -> set[int]:
    """Return the outlier count for each threshold within the rank error. NaN exceeds every threshold."""
    sorted_totals = sorted(get_numeric_values(valid_rows, "total_amount"))
    allowed_thresholds = sorted_totals[
        max(len(sorted_totals) * 994 // 1000 - 1, 0) : -(
            -len(sorted_totals) * 996 // 1000
        )
    ]
    non_null_totals = [
        row["total_amount"] for row in valid_rows if row["total_amount"] is not None
    ]
    return {
        sum(not total <= threshold for total in non_null_totals)
        for threshold in allowed_thresholds
    } or {0}


def test_run_returns_both_gold_metrics_and_rerun_overwrites_all_tables(delivered):
    assert set(to_tuples(run_all(delivered))) == EXPECTED_ANSWERS
    assert set(to_tuples(run_all(delivered, resume=True))) == EXPECTED_ANSWERS
    expected_summary = [
        ("bronze", 5, 5, 2),
        ("silver", 4, 4, 2),
        ("gold_monthly", 2, 4, 2),
        ("gold_hourly", 1, 1, 2),
    ]
    assert to_tuples(summarize_run(delivered)) == expected_summary


def test_failed_run_resumes_from_persisted_state_only(spark, delivered, uploads):
    with stopping_before_release(delivered.silver), pytest.raises(SimulatedJobFailure):
        run_all(delivered)
    assert not spark.catalog.tableExists(delivered.silver.name)

    spark.sql(f"DROP SCHEMA {delivered.bronze.name.split('.')[0]} CASCADE")
    write_monthly_upload(uploads, "2023-02", [trip()])
    restarted_lake = Lakehouse(spark.newSession(), delivered.settings)
    with stopping_before_release(restarted_lake.hourly_passengers), pytest.raises(
        SimulatedJobFailure
    ):
        run_all(restarted_lake, resume=True)
    with pytest.raises(ValueError, match="other settings"):
        run_all(restarted_lake.with_settings(period=Period.month(2023, 1)), resume=True)

    assert set(to_tuples(run_all(restarted_lake, resume=True))) == EXPECTED_ANSWERS
    assert [row.written_in_run for row in summarize_run(restarted_lake).collect()] == [
        1,
        2,
        2,
        3,
    ]


def test_curate_audits_written_silver_table(delivered):
    ingest(delivered)
    report = curate(delivered)
    expected = {
        "bronze_count": 5,
        "removed_percentage": 20.0,
        "negative_amount_flagged": 1,
        "max_total_amount": 20.0,
    }
    assert expected.items() <= report.audit.items()
    assert (report.outlier_threshold, len(report.preview)) == (20.0, 4)
    assert delivered.silver.published().partitions == {
        ("2023-01-05",),
        ("2023-01-31",),
        ("2023-05-02",),
    }


def test_silver_table_contains_all_valid_trips_with_flags(spark, data_dir):
    silver_table = curate_silver(spark, data_dir).toArrow()
    assert_same_rows(
        silver_table.drop_columns(NONDETERMINISTIC_COLUMNS),
        run_duckdb_query(data_dir, SILVER_SQL),
    )
    rows = records(silver_table)
    outliers, non_outliers = (
        [row for row in rows if row["is_total_amount_outlier"] is flag]
        for flag in (True, False)
    )
    assert len(outliers) in allowed_outlier_counts(rows)
    assert max(get_numeric_values(non_outliers, "total_amount"), default=0) < min(
        get_numeric_values(outliers, "total_amount"), default=1
    )
    assert len({row["updated_at"] for row in rows}) <= 1


def test_preview_returns_ten_silver_rows(spark, sample_dir):
    preview_rows = Counter(
        to_tuples(silver_preview(spark, sample_dir).drop(*NONDETERMINISTIC_COLUMNS))
    )
    assert preview_rows.total() == 10
    assert preview_rows <= Counter(to_tuples(run_duckdb_query(sample_dir, SILVER_SQL)))


def test_flag_audit_matches_row_by_row_counts(spark, data_dir):
    valid_rows = get_curated_records(data_dir)
    null_passenger_count = sum(row["passenger_count"] is None for row in valid_rows)
    *exact_counts, outlier_count = silver_flag_audit(spark, data_dir).first()
    assert exact_counts == [
        null_passenger_count,
        null_passenger_count
        + sum(
            count <= 0 for count in get_numeric_values(valid_rows, "passenger_count")
        ),
        sum(total < 0 for total in get_numeric_values(valid_rows, "total_amount")),
        sum(
            distance <= 0
            for distance in get_numeric_values(valid_rows, "trip_distance")
        ),
    ]
    assert outlier_count in allowed_outlier_counts(valid_rows)
