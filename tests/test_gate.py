import pytest

from tests.compare import assert_same_rows, to_tuples
from tests.trips import (
    SimulatedJobFailure,
    to_arrow_table,
    at,
    create_trips_df,
    stopping_before_release,
    trip,
)
from tripmill.plans.gate import apply_file_quality_gate, check_file_quality
from tripmill.plans.publish import mean_amount_by_month

TRIPS_AT_THRESHOLD = [trip(source_file="sound")] * 9 + [
    trip(seconds=0, source_file="sound")
]
TRIPS_OVER_THRESHOLD = [trip(source_file="suspect")] * 8 + [
    trip(seconds=0, total_amount=-9.0, source_file="suspect")
]


def test_file_over_threshold_is_fully_quarantined_after_job_retry(spark, lake):
    lake = lake.with_inputs(
        bronze=create_trips_df(spark, TRIPS_AT_THRESHOLD + TRIPS_OVER_THRESHOLD)
    )
    with stopping_before_release(lake.silver), pytest.raises(SimulatedJobFailure):
        apply_file_quality_gate(lake)
    assert sorted(to_tuples(apply_file_quality_gate(lake))) == [
        ("sound", 10, None, "published", 9, 0),
        ("suspect", 9, "removed,negative_amount", "held", 0, 9),
    ]
    assert_same_rows(
        lake.table(lake.settings.tables.held_trips).read(),
        to_arrow_table(TRIPS_OVER_THRESHOLD),
    )
    assert to_tuples(mean_amount_by_month(lake)) == [(at("2023-02-01"), 20.0, 9)]
    assert (
        lake.table(lake.settings.tables.file_verdicts)
        .read()
        .where("checked_at IS NOT NULL")
        .count()
        == 2
    )


def test_checks_and_thresholds_are_configurable(spark):
    results_df = check_file_quality(
        create_trips_df(spark, TRIPS_AT_THRESHOLD + TRIPS_OVER_THRESHOLD),
        {"removed": 0.5, "total_amount = 20": 0.9},
    )
    assert sorted(to_tuples(results_df)) == [
        ("sound", 10, "total_amount = 20", "held"),
        ("suspect", 9, None, "published"),
    ]
