from unittest import mock

import pytest

from tests.compare import to_tuples
from tests.trips import create_trips_df, trip
from tripmill.quality import quarantine
from tripmill.quality.expectations import (
    Expectation,
    check_expectations,
    evaluate_expectations,
)


def test_failure_rate_equal_to_threshold_passes(spark):
    trips_df = create_trips_df(
        spark, [trip(VendorID=vendor_id) for vendor_id in range(100)]
    )
    expectations = [
        Expectation("at", "VendorID < 29", 0.29),
        Expectation("over", "VendorID < 30", 0.29),
    ]
    assert to_tuples(evaluate_expectations(trips_df, expectations)) == [
        ("at", 100, 29, True),
        ("over", 100, 30, False),
    ]


def test_each_run_returns_overall_status_and_appends_to_history(spark, lake):
    passing_result = check_expectations(
        lake.with_inputs(bronze=create_trips_df(spark, [trip()]))
    )
    failing_result = check_expectations(
        lake.with_inputs(
            bronze=create_trips_df(spark, [trip(), trip(total_amount=-1.0)])
        )
    )
    assert (passing_result.passed, failing_result.passed) == (True, False)
    assert to_tuples(
        failing_result.verdicts.where("NOT passed").select("expectation")
    ) == [("amount_not_negative",)]
    history_df = lake.table(lake.settings.tables.verdicts).read()
    assert [
        row["count"] for row in history_df.groupBy("checked_at").count().collect()
    ] == [6, 6]


def test_rejects_duplicate_expectation_names(spark):
    with pytest.raises(ValueError, match="name of its own"):
        evaluate_expectations(
            create_trips_df(spark, []),
            [Expectation("same", "true"), Expectation("same", "false")],
        )


def test_quarantine_raises_reconciliation_error_on_missing_rows(spark, lake):
    trips_df = create_trips_df(spark, [trip(), trip(seconds=0)])
    drop_rejected_patch = mock.patch.object(
        quarantine, "rejected_trips", return_value=trips_df.limit(0)
    )
    with drop_rejected_patch, pytest.raises(quarantine.ReconciliationError):
        quarantine.quarantine(lake.with_inputs(bronze=trips_df))
