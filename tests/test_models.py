"""Test model accuracy on held-out trips and robustness on edge cases."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from tests.trips import create_trips_df, get_curated_records, trip
from tripmill import Period
from tripmill.models import anomalies, demand, segments
from tripmill.operators.curation import filter_valid_trips
from tripmill.quality.expectations import Expectation, evaluate_expectations
from tripmill.quality.suggestions import suggest_quality_rules, suggest_rules
from tripmill.schema import PICKUP
from tripmill.sources.datasets import read_table, read_trips

MAY = "2023-05-01"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def kept(sample_dir) -> pd.DataFrame:
    return pd.DataFrame(get_curated_records(sample_dir))


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, sample_dir, kept):
    start = pd.Timestamp("2023-05-25")
    week = pd.Timedelta(weeks=1)
    counts = kept.groupby(["PULocationID", kept[PICKUP].dt.floor("h")]).size().to_dict()
    zone_means = kept[kept[PICKUP] < start].groupby("PULocationID").size() / (144 * 24)
    result = to_pandas(demand.hourly_trip_forecast(spark, sample_dir))
    zone_hours = list(zip(result.PULocationID, result.hour_start, strict=True))

    hours = pd.date_range(start, periods=168, freq="h")
    assert sorted(zone_hours) == [
        (zone, hour) for zone in zone_means.index for hour in hours
    ]
    assert list(result.actual_trips) == [
        counts.get(zone_hour, 0) for zone_hour in zone_hours
    ]
    assert 0.85 <= result.forecast_trips.sum() / result.actual_trips.sum() <= 1.15
    predictions = (
        result.forecast_trips,
        result.PULocationID.map(zone_means),
        [counts.get((z, h - week), 0) for z, h in zone_hours],
    )
    forecast_error, *baseline_errors = (
        ((result.actual_trips - prediction) ** 2).sum() for prediction in predictions
    )
    assert forecast_error < min(baseline_errors)


def test_forecast_reproduces_weekly_pattern_and_handles_short_history(spark):
    monday_trips = [trip(f"2023-01-{day:02d} 08:30") for day in (2, 9, 16, 23)] * 3
    trips_df = filter_valid_trips(
        create_trips_df(
            spark,
            [
                *monday_trips,
                trip("2023-01-30 08:00", PULocationID=9),
                trip(PULocationID=None),
            ],
        )
    )
    forecast = to_pandas(
        demand.forecast_week(trips_df, Period(date(2023, 1, 1), date(2023, 1, 29)))
    )
    assert len(forecast) == 168
    nonzero_hours = forecast[forecast.forecast_trips > 0].values.tolist()
    assert nonzero_hours == [[1, pd.Timestamp("2023-01-30 08:00"), 0, pytest.approx(3)]]
    short_history_forecast = to_pandas(
        demand.forecast_week(trips_df, Period(date(2023, 1, 1), date(2023, 1, 3)))
    )
    assert short_history_forecast.forecast_trips.sum(skipna=False) == pytest.approx(3)


def test_forecast_trains_on_all_trips_in_demand_spike(spark):
    monday_trips = [trip(f"2023-01-{day:02d} 08:30") for day in (2, 9, 16, 23)] * 20
    trips_df = filter_valid_trips(
        create_trips_df(spark, monday_trips + [trip("2023-01-09 08:30")] * 5000)
    )
    forecast = to_pandas(
        demand.forecast_week(trips_df, Period(date(2023, 1, 1), date(2023, 1, 29)))
    )
    assert forecast.forecast_trips.sum() == pytest.approx(5080 / 4)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_segment_centroids_are_means_of_assigned_trips(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = pd.DataFrame(get_curated_records(data_dir))[
        ["trip_distance", "trip_duration_minutes", "total_amount"]
    ].to_numpy()
    points = np.log(features[(np.isfinite(features) & (features > 0)).all(axis=1)])
    result = to_pandas(segments.trip_segments(spark, data_dir))
    centroids = result[["log_distance", "log_minutes", "log_amount"]].to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)

    assert list(result.sort_values("log_amount").segment) == [1, 2, 3, 4, 5, 6]
    assert list(result.records) == list(np.bincount(labels))
    assert (
        np.abs(centroids - [points[labels == i].mean(axis=0) for i in range(6)]).max()
        <= 0.02
    )
    if folder == "sample_dir":
        assert (
            squared_distances.min(axis=1).sum()
            <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize("distinct", [0, 1, 3, 7])
def test_segment_count_is_capped_by_distinct_trip_count(spark, distinct):
    rows = [trip(total_amount=21 + cents / 100) for cents in range(distinct)] * 3
    clusters = to_pandas(
        segments.cluster_trips(filter_valid_trips(create_trips_df(spark, rows)))
    )
    assert (len(clusters), clusters.records.sum()) == (min(distinct, 6), len(rows))


def test_injected_anomalies_score_in_top_percentile(spark, sample_dir, kept):
    base_fields = {
        "PULocationID": 77,
        "DOLocationID": 114,
        "payment_type": 2,
        "trip_distance": 1.5,
    }
    injected_trips = {
        "fare": trip(seconds=600, fare_amount=95.0, total_amount=95.0),
        "duration": trip(seconds=15_000, fare_amount=12.0, total_amount=12.0),
        "billing_gap": trip(seconds=600, fare_amount=12.0, total_amount=90.0),
    }
    rows = [row | base_fields | {"VendorID": 2} for row in injected_trips.values()]
    scores = to_pandas(
        anomalies.score_trips(
            filter_valid_trips(
                read_trips(spark, sample_dir).union(create_trips_df(spark, rows))
            )
        )
    )
    assert len(scores) == len(kept) + len(injected_trips)
    for feature, row in injected_trips.items():
        scored_trip = scores[
            (scores[PICKUP] == row[PICKUP])
            & (scores.total_amount == row["total_amount"])
        ].iloc[0]
        assert scored_trip.anomaly_score > scores.anomaly_score.quantile(0.99)
        assert (scored_trip.oddest_aspect, scored_trip.has_known_anomaly) == (
            feature,
            False,
        )


def test_day_long_trips_and_invalid_codes_score_in_top_percentile(spark, sample_dir):
    base_fields = {
        "VendorID": 2,
        "PULocationID": 77,
        "DOLocationID": 114,
        "payment_type": 2,
        "trip_distance": 1.5,
    }
    defects = [
        {},
        {"VendorID": 12},
        {"PULocationID": 348},
        {"RatecodeID": 11.0},
        {"payment_type": 12},
    ]
    rows = [
        trip(seconds=600, fare_amount=12.01, total_amount=12.01) | base_fields | defect
        for defect in defects
    ]
    trips_df = filter_valid_trips(
        read_trips(spark, sample_dir).union(create_trips_df(spark, rows))
    )
    scores = to_pandas(
        anomalies.score_trips(trips_df, read_table(spark, sample_dir, "taxi_zones"))
    )
    is_top_percentile = scores.anomaly_score > scores.anomaly_score.quantile(0.99)
    is_injected = (scores[PICKUP] == rows[0][PICKUP]) & (scores.total_amount == 12.01)
    assert sorted(scores.oddest_aspect[is_injected & is_top_percentile]) == [
        "payment",
        "rate",
        "unknown_zone",
        "vendor",
    ]
    assert is_top_percentile[scores.trip_duration_minutes > 23 * 60].mean() >= 0.9


def test_every_valid_trip_has_finite_anomaly_score(spark, data_dir):
    scores = to_pandas(anomalies.trip_anomaly_scores(spark, data_dir)).anomaly_score
    assert len(scores) == len(get_curated_records(data_dir))
    assert scores.between(0, math.inf, inclusive="left").all()


def test_suggested_conditions_match_reported_row_counts(spark, data_dir):
    suggestions = suggest_quality_rules(spark, data_dir).collect()
    assert bool(suggestions) == bool(get_curated_records(data_dir))
    expectations = [Expectation(row.rule, row.condition) for row in suggestions] + [
        Expectation("none", "false")
    ]
    failures = {
        row.expectation: row.failed_rows
        for row in evaluate_expectations(
            read_trips(spark, data_dir), expectations
        ).collect()
    }
    assert failures == {
        row.rule: row.past_rows + row.recent_rows for row in suggestions
    } | {"none": 0}


def test_suggested_rules_remove_phantom_trips_flag_outliers_and_detect_recent_spike(
    spark,
):
    def make_batch(day: int, count: int, **overrides) -> list[dict]:
        metadata = {"ingestion_timestamp": pd.Timestamp(2023, 2, day).to_pydatetime()}
        return [
            trip(total_amount=15.0 + n % 10, **metadata) | overrides
            for n in range(count)
        ]

    rows = [
        row
        for day in range(1, 11)
        for row in make_batch(day, 400) + make_batch(day, 4, VendorID=None)
    ]
    rows += make_batch(2, 3, total_amount=900.0) + make_batch(
        3, 2, total_amount=0.0, trip_distance=0.0
    )
    rows += (
        make_batch(4, 1, store_and_fwd_flag="?")
        + make_batch(4, 9, store_and_fwd_flag="it's\\")
        + make_batch(10, 200, VendorID=None)
    )
    rules = {
        row.rule: row
        for row in suggest_rules(
            filter_valid_trips(create_trips_df(spark, rows))
        ).collect()
    }

    assert (rules["amount_too_high"].kind, rules["amount_too_high"].past_rows) == (
        "flag",
        3,
    )
    assert (
        rules["neither_moved_nor_billed"].kind,
        rules["neither_moved_nor_billed"].past_rows,
    ) == ("removal", 2)
    assert rules["unusual_store_and_fwd_flag"].past_rows == 1
    vendor_rule = rules["vendor_present"]
    assert (vendor_rule.kind, vendor_rule.holds) == ("expectation", False)
    assert vendor_rule.past_share < vendor_rule.suggested_limit < 0.02
