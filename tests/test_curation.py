import math
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import records, to_tuples
from tests.trips import at, create_trips_df, trip
from tripmill import OutlierRule, Period
from tripmill.functions.times import fast_to_date
from tripmill.operators.curation import (
    filter_valid_trips,
    outlier_threshold,
    build_silver,
    to_silver,
)
from tripmill.operators.metrics import hourly_passengers, monthly_amount
from tripmill.quality.quarantine import rejected_trips
from tripmill.schema import DROPOFF, PICKUP

FLAGS = (
    "has_passenger_information",
    "has_valid_passenger_count",
    "has_negative_amount",
    "is_disputed_trip",
    "has_valid_distance",
    "is_total_amount_outlier",
)


def test_trips_are_valid_or_rejected_with_expected_failed_rules(spark):
    cases = [
        (trip(), None),
        (trip("2023-01-01 00:00"), None),
        (trip("2022-12-31 23:59:59"), "period"),
        (trip("2023-05-31 23:59:59"), None),
        (trip("2023-06-01 00:00"), "period"),
        (trip(None), "period,duration"),
        (trip(seconds=None), "duration"),
        (trip(seconds=-900), "duration"),
        (trip("2023-02-01 10:00:00.1", 0.8), "duration"),
        (trip("2023-02-01 10:00:00.9", 0.2), None),
        (trip(seconds=59, trip_distance=0.0), "phantom"),
        (trip(seconds=60, trip_distance=0.0), None),
        (trip(seconds=30, trip_distance=None), "phantom"),
        (trip(seconds=60, trip_distance=None), None),
        (trip(seconds=30, trip_distance=-1.0), None),
        (trip("2031-01-01", 0, trip_distance=0.0), "period,duration,phantom"),
    ]
    trips_df = create_trips_df(
        spark, [row | {"VendorID": case_id} for case_id, (row, _) in enumerate(cases)]
    )
    valid_rows = [
        (row.VendorID, None) for row in filter_valid_trips(trips_df).collect()
    ]
    rejected_rows = [
        (row.VendorID, row.failed_rules) for row in rejected_trips(trips_df).collect()
    ]
    assert sorted(valid_rows + rejected_rows) == [
        (case_id, rules) for case_id, (_, rules) in enumerate(cases)
    ]


def test_quality_flags_mark_anomalies_and_propagate_nulls(spark):
    cases = [
        ({}, (True, True, False, False, True, False)),
        ({"passenger_count": None}, (False, False, False, False, True, False)),
        ({"passenger_count": 0.0}, (True, False, False, False, True, False)),
        (
            {"total_amount": -5.0, "payment_type": 4},
            (True, True, True, True, True, False),
        ),
        (
            {"total_amount": None, "payment_type": None},
            (True, True, None, None, True, None),
        ),
        (
            {"total_amount": 50.0, "trip_distance": -1.0},
            (True, True, False, False, False, False),
        ),
        (
            {"total_amount": 50.01, "trip_distance": None},
            (True, True, False, False, None, True),
        ),
        ({"total_amount": math.nan}, (True, True, False, False, True, True)),
    ]
    silver_df = to_silver(
        filter_valid_trips(
            create_trips_df(spark, [trip(**overrides) for overrides, _ in cases])
        ),
        threshold=50.0,
    )
    assert to_tuples(silver_df.select(*FLAGS)) == [flags for _, flags in cases]


def test_timestamps_use_wall_clock_time_across_dst_start(spark):
    valid_df = filter_valid_trips(
        create_trips_df(
            spark, [trip("2023-03-12 01:55", 4200), trip("2023-03-12 02:30", 90)]
        )
    )
    assert to_tuples(valid_df.select("pickup_hour", "trip_duration_minutes")) == [
        (1, 70.0),
        (2, 1.5),
    ]


def test_fast_to_date_handles_midnight_boundaries_across_years(spark):
    midnights = [at(f"{year}-01-01") for year in (1900, 1969, 1970, 2023, 9999)]
    timestamps = [
        midnight + timedelta(microseconds=offset)
        for midnight in midnights
        for offset in (-1, 0, 1)
    ]
    dates_df = create_trips_df(
        spark, [trip(timestamp) for timestamp in timestamps]
    ).select(fast_to_date(PICKUP))
    assert to_tuples(dates_df) == [(timestamp.date(),) for timestamp in timestamps]


def test_build_silver_accepts_minimal_schema_and_timezone_aware_timestamps(spark):
    minimal_df = create_trips_df(
        spark, [trip(), trip(), trip("2023-06-01 10:00")]
    ).selectExpr(
        *(
            "VendorID",
            "passenger_count",
            "total_amount",
            "payment_type",
            "trip_distance",
            "source_file",
        ),
        *(
            f"timestamp({column}) AS {column}"
            for column in (PICKUP, DROPOFF, "ingestion_timestamp")
        ),
    )
    assert (
        to_tuples(build_silver(minimal_df).select("pickup_date", "pickup_hour"))
        == [(date(2023, 2, 1), 10)] * 2
    )


def test_explicit_run_time_sets_updated_at(spark):
    run_time = datetime(2023, 6, 2, 8, tzinfo=UTC)
    assert (
        records(
            to_silver(
                filter_valid_trips(create_trips_df(spark, [trip()])), 1.0, run_time
            )
        )[0]["updated_at"]
        == run_time
    )


@pytest.mark.parametrize("rank_error", [0, 0.001])
def test_outlier_threshold_ignores_rejected_trips_nulls_and_nans(spark, rank_error):
    rule = OutlierRule(0.5, rank_error)
    totals = [-10.0, 5.0, 7.0, None, math.nan, math.nan, math.nan]
    trips_df = create_trips_df(
        spark,
        [trip(total_amount=total) for total in totals]
        + [trip(seconds=0, total_amount=99.0)] * 5,
    )
    assert to_tuples(outlier_threshold(filter_valid_trips(trips_df), rule)) == [
        (3, 5.0)
    ]
    assert to_tuples(
        outlier_threshold(filter_valid_trips(create_trips_df(spark, [])), rule)
    ) == [(0, None)]


def test_build_silver_handles_empty_input_and_all_null_totals(spark):
    assert build_silver(create_trips_df(spark, [])).isEmpty()
    assert (
        build_silver(create_trips_df(spark, [trip(total_amount=None)]))
        .first()
        .is_total_amount_outlier
        is None
    )


def test_monthly_mean_is_per_trip_rounds_half_up_and_counts_null_totals(spark):
    rows = [
        (date(2023, 1, 1), 10.0),
        (date(2023, 1, 31), 20.0),
        (date(2023, 1, 9), None),
        (date(2023, 2, 1), 1.005),
    ]
    silver_df = spark.createDataFrame(
        [*rows, (date(2023, 4, 1), None)], "pickup_date date, total_amount double"
    )
    expected = [
        (at("2023-01-01"), 15.0, 3),
        (at("2023-02-01"), 1.01, 1),
        (at("2023-04-01"), None, 1),
    ]
    assert sorted(to_tuples(monthly_amount(silver_df))) == expected


def test_hourly_mean_uses_valid_passenger_counts_in_report_month(spark):
    passenger_counts = {
        "05-01 10": 1.0,
        "05-02 10": 3.0,
        "05-03 10": None,
        "05-04 11": 2.0,
        "04-30 10": 9.0,
        "05-09 12": 0.0,
    }
    silver_df = build_silver(
        create_trips_df(
            spark,
            [
                trip(f"2023-{time}:00", passenger_count=n)
                for time, n in passenger_counts.items()
            ],
        )
    )
    assert sorted(to_tuples(hourly_passengers(silver_df))) == [
        (10, 2.0, 2),
        (11, 2.0, 1),
    ]
    assert to_tuples(hourly_passengers(silver_df, Period.month(2023, 4))) == [
        (10, 9.0, 1)
    ]


def test_period_parses_strings_and_rejects_empty_range():
    assert Period.parse("2023-12") == Period(date(2023, 12, 1), date(2024, 1, 1))
    assert Period.parse("2023-01-31/2023-03-01").months == [
        date(2023, 1, 1),
        date(2023, 2, 1),
    ]
    with pytest.raises(ValueError, match="start before it ends"):
        Period.parse("2023-02-01/2023-02-01")


trip_strategy = st.builds(
    trip,
    st.none() | st.datetimes(at("2022-12-25"), at("2023-06-05")),
    st.none() | st.floats(-2, 62) | st.just(900),
    trip_distance=st.sampled_from([None, 0.0, -0.0, -1.0, 2.0, math.nan]),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(trip_strategy, max_size=40))
def test_every_trip_is_either_rejected_or_counted_in_gold(spark, rows):
    def is_valid_trip(row: dict) -> bool:
        if (
            row[PICKUP] is None
            or row[DROPOFF] is None
            or not at("2023-01-01") <= row[PICKUP] < at("2023-06-01")
        ):
            return False
        duration = row[DROPOFF].replace(microsecond=0) - row[PICKUP].replace(
            microsecond=0
        )
        return duration >= timedelta(seconds=1 if row["trip_distance"] else 60)

    trips_df = create_trips_df(spark, rows)
    valid_count = sum(map(is_valid_trip, rows))
    assert (
        sum(row.total_trips for row in monthly_amount(build_silver(trips_df)).collect())
        == valid_count
    )
    assert rejected_trips(trips_df).count() == len(rows) - valid_count
