"""Report tests on small datasets with hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.compare import to_tuples
from tests.trips import at, create_trips_df, trip, write_data_dir
from tripmill import Period
from tripmill.operators.curation import filter_valid_trips, removal_rules
from tripmill.quality.billing import match_reversals
from tripmill.quality.monitoring import (
    compute_daily_alerts,
    compute_distribution_drift,
    find_feed_gaps,
)
from tripmill.quality.policies import count_rejections_by_rule, count_removals_by_cutoff
from tripmill.quality.profiles import profile_numeric_columns
from tripmill.reports.dashboard import trip_metrics_cube
from tripmill.reports.fleet_use import compute_daily_peak_concurrency
from tripmill.reports.routes import find_busiest_routes
from tripmill.reports.settlement import compute_as_of_metrics, compute_net_means
from tripmill.streaming.monitors import stream_quality_windows


def test_peak_concurrency_counts_trip_on_every_date_it_spans(spark):
    long_trip = trip("2023-01-31 23:00", seconds=26 * 3600)
    back_to_back = [trip("2023-02-01 10:00", 600), trip("2023-02-01 10:10", 600)]
    peaks_df = compute_daily_peak_concurrency(
        filter_valid_trips(create_trips_df(spark, [long_trip, *back_to_back])),
        Period.month(2023, 2),
    )
    assert to_tuples(peaks_df) == [
        (date(2023, 2, 1), 2, at("2023-02-01 10:00")),
        (date(2023, 2, 2), 1, at("2023-02-02")),
    ]


def test_feed_gap_must_exceed_threshold_in_whole_seconds(spark):
    pickups = ("2023-02-01 01:00:00", "2023-02-01 04:00:00.9", "2023-02-01 07:00:01")
    gaps_df = find_feed_gaps(
        create_trips_df(spark, [trip(pickup) for pickup in pickups])
    )
    assert to_tuples(gaps_df) == [
        (1, at("2023-02-01 04:00"), at("2023-02-01 07:00:01"), 10_801)
    ]


def test_each_charge_matches_at_most_one_reversal(spark):
    totals = (20.0, -20.0, -20.0, 35.0, -5.0)
    matches_df = match_reversals(
        create_trips_df(
            spark, [trip(VendorID=None, total_amount=total) for total in totals]
        )
    )
    assert sorted(row[-4:] for row in to_tuples(matches_df)) == [
        (5.0, 1, 0, 1),
        (20.0, 2, 1, 1),
    ]


def test_net_mean_excludes_duplicates_and_reversed_charges(spark):
    duplicates = [trip("2023-02-01 08:00", total_amount=10.0)] * 3
    reversal_pair = [
        trip("2023-02-01 09:00", total_amount=total) for total in (50.0, -50.0)
    ]
    means_df = compute_net_means(
        create_trips_df(
            spark,
            [*duplicates, *reversal_pair, trip("2023-02-01 10:00", total_amount=30.0)],
        )
    )
    assert to_tuples(means_df) == [(at("2023-02-01"), 6, 10.0, 2, 1, 2, 20.0)]


def test_as_of_metrics_converge_as_late_trips_are_ingested(spark):
    totals_by_ingestion_time = {"2023-03-01 06:00": 10.0, "2023-03-09 06:00": 30.0}
    trips_df = create_trips_df(
        spark,
        [
            trip(ingestion_timestamp=at(time), total_amount=total)
            for time, total in totals_by_ingestion_time.items()
        ],
    )
    as_of_df = compute_as_of_metrics(
        filter_valid_trips(trips_df), waiting_days=(0, 1, 9)
    ).drop("pickup_month")
    assert to_tuples(as_of_df) == [
        (0, 0, 0.0, None, None),
        (1, 1, 0.5, 10.0, 10.0),
        (9, 2, 1.0, 20.0, 0.0),
    ]


def test_higher_cutoff_removes_more_zero_distance_trips(spark):
    zero_distance_trips = [
        trip(seconds=seconds, trip_distance=0.0, total_amount=total)
        for seconds, total in ((20, 0.0), (90, 4.0))
    ]
    removals_df = count_removals_by_cutoff(
        create_trips_df(
            spark, [*zero_distance_trips, trip(seconds=20), trip(seconds=0)]
        ),
        cutoffs=(60, 120),
    )
    assert to_tuples(removals_df) == [(60, 1, 0, 2, 12.0), (120, 2, 1, 1, 20.0)]


def test_alert_requires_more_than_twice_the_trailing_seven_day_rate(spark):
    counts_by_day = {
        "02-01": (4, 1),
        "02-08": (2, 1),
        "02-09": (2, 0),
        "02-16": (4, 1),
        "02-24": (1, 1),
    }
    rows = [
        trip(f"2023-{day} 10:00", passenger_count=None if i < null_count else 1.0)
        for day, (row_count, null_count) in counts_by_day.items()
        for i in range(row_count)
    ]
    alerts_df = (
        compute_daily_alerts(create_trips_df(spark, rows))
        .where("indicator = 'null_passengers'")
        .drop("indicator")
    )
    assert sorted(to_tuples(alerts_df)) == [
        (date(2023, 2, 1), 4, 1, 0.25, None, False),
        (date(2023, 2, 8), 2, 1, 0.5, 0.25, False),
        (date(2023, 2, 9), 2, 0, 0.0, 0.5, False),
        (date(2023, 2, 16), 4, 1, 0.25, 0.0, True),
        (date(2023, 2, 24), 1, 1, 1.0, None, False),
    ]


def test_drift_is_max_cdf_distance_between_consecutive_months(spark):
    totals_by_month = {
        "01": [1.0, 2.0, 2.0, 4.0],
        "02": [2.0, 5.0, None, math.nan],
        "03": [2.0, 2.0, 5.0, 5.0],
        "05": [9.0],
    }
    rows = [
        trip(f"2023-{month}-09", total_amount=total)
        for month in totals_by_month
        for total in totals_by_month[month]
    ]
    assert sorted(
        to_tuples(
            compute_distribution_drift(
                filter_valid_trips(create_trips_df(spark, rows)), ["total_amount"]
            )
        )
    ) == [
        (at("2023-02-01"), "total_amount", 2, 4, 0.5),
        (at("2023-03-01"), "total_amount", 4, 2, 0.0),
    ]


def test_busiest_routes_break_ties_by_zone_and_use_lower_median(spark):
    trip_specs = [
        (2, 1, 60, 10.0),
        (2, 1, 600, None),
        (1, 9, 120, None),
        (1, 9, 180, None),
    ]
    trip_specs += [(1, 1, 90, 7.0), (1, 3, 90, 8.0), *[(None, 1, 60, 1.0)] * 3]
    rows = [
        trip(
            seconds=duration,
            PULocationID=pickup_zone,
            DOLocationID=dropoff_zone,
            total_amount=total,
        )
        for pickup_zone, dropoff_zone, duration, total in trip_specs
    ]
    assert sorted(
        to_tuples(
            find_busiest_routes(
                filter_valid_trips(create_trips_df(spark, rows)), top=3
            ).drop("pickup_month")
        )
    ) == [
        (1, 1, 9, 2, None, 2.0),
        (2, 2, 1, 2, 10.0, 1.0),
        (3, 1, 1, 1, 7.0, 1.5),
    ]


def test_cube_distinguishes_null_vendor_from_subtotal(spark, tmp_path):
    null_vendor_trip = trip(VendorID=None, total_amount=None, passenger_count=0.0)
    rows = [trip(passenger_count=3.0), trip(total_amount=-5.5), null_vendor_trip]
    cube_rows = to_tuples(trip_metrics_cube(spark, write_data_dir(tmp_path, rows)))
    assert len(cube_rows) == 12
    assert {row for row in cube_rows if row[0] in (3, 5, 7)} == {
        (3, at("2023-02-01"), None, None, 3, 14.5, 2.0),
        (5, None, 1, None, 2, 14.5, 2.0),
        (5, None, None, None, 1, None, None),
        (7, None, None, None, 3, 14.5, 2.0),
    }


def test_counts_total_and_exclusive_rejections_per_rule(spark):
    valid_trips = [
        trip("2023-01-01 00:00"),
        trip(seconds=60, trip_distance=0.0),
        trip(seconds=1, trip_distance=-1.0),
    ]
    failing_one_rule = [
        trip("2023-06-01"),
        trip(seconds=0.9),
        trip(seconds=None),
        trip(seconds=59, trip_distance=None),
    ]
    failing_multiple_rules = [
        trip(None, trip_distance=0.0),
        trip(seconds=0, trip_distance=0.0),
    ]
    rejections_df = count_rejections_by_rule(
        create_trips_df(spark, valid_trips + failing_one_rule + failing_multiple_rules),
        removal_rules(),
    )
    assert to_tuples(rejections_df) == [
        ("period", 2, 1),
        ("duration", 4, 2),
        ("phantom", 3, 1),
    ]


def test_pickup_falls_in_two_half_open_sliding_windows(spark, tmp_path):
    boundary_trip = trip("2023-01-01 02:59:59.999999", 0, passenger_count=None)
    rows = [
        boundary_trip,
        trip("2023-01-01 03:00", total_amount=-1.0),
        trip("2023-01-01", VendorID=None),
        trip("2022-12-31"),
    ]
    assert set(
        to_tuples(stream_quality_windows(spark, write_data_dir(tmp_path, rows)))
    ) == {
        (at("2022-12-31 21:00"), 1, 1, 1, 1, 0),
        (at("2023-01-01 00:00"), 1, 2, 1, 1, 1),
        (at("2023-01-01 03:00"), 1, 1, 0, 0, 1),
        (at("2022-12-31 21:00"), None, 1, 0, 0, 0),
        (at("2023-01-01 00:00"), None, 1, 0, 0, 0),
    }


def test_profile_counts_nan_as_non_null_but_excludes_it_from_range_and_mean(spark):
    trips_df = create_trips_df(
        spark,
        [
            trip(VendorID=None, extra=extra)
            for extra in (None, math.nan, -0.0, -1.0, 5.0)
        ],
    )
    [profile] = to_tuples(profile_numeric_columns(trips_df, columns=["extra"]))
    assert profile == (None, "extra", 5, 1, 1, 1, -1.0, 5.0, pytest.approx(4 / 3))
