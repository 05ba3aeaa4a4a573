"""Test iterative reports that SQL can't express against row-level NumPy reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import to_tuples
from tests.trips import at, create_trips_df, get_curated_records, trip
from tripmill.operators.curation import filter_valid_trips
from tripmill.reports.clipped_mean import (
    compute_sigma_clipped_means,
    clipped_monthly_amount,
)
from tripmill.reports.route_mix import (
    compute_mix_adjusted_means,
    mix_adjusted_monthly_amount,
)
from tripmill.reports.zone_rank import rank_zones, zone_flow_rank


def get_billed_trips(data_dir: str) -> list[dict]:
    curated_records = get_curated_records(data_dir)
    return [
        row
        for row in curated_records
        if row["total_amount"] is not None and math.isfinite(row["total_amount"])
    ]


def route_key(row: dict) -> tuple:
    return row["PULocationID"], row["DOLocationID"]


def assert_close(result, expected: dict) -> None:
    assert {key: tuple(values) for key, *values in to_tuples(result)} == {
        key: pytest.approx(values, rel=1e-9) for key, values in expected.items()
    }


def reference_sigma_clip(totals: list[float]) -> tuple:
    values, iterations = np.array(totals), 0
    while (is_outlier := np.abs(values - values.mean()) > 4 * values.std()).any():
        values = values[~is_outlier]
        iterations = iterations + 1
    return (
        len(totals),
        iterations,
        len(values),
        values.mean(),
        values.min(),
        values.max(),
    )


def test_sigma_clipped_means_match_reference(spark, data_dir):
    totals_by_month = defaultdict(list)
    for row in get_billed_trips(data_dir):
        totals_by_month[row["pickup_month"]].append(row["total_amount"])
    assert_close(
        clipped_monthly_amount(spark, data_dir),
        {
            month: reference_sigma_clip(totals)
            for month, totals in totals_by_month.items()
        },
    )


def test_sigma_clipping_handles_constant_large_and_boundary_totals(spark):
    totals_by_month = {
        at("2023-01-01"): [0.1] * 7,
        at("2023-02-01"): [1e9 + cents / 100 for cents in range(60)] + [1e9 + 9],
        at("2023-03-01"): [float(n) for n in range(60)]
        + [10.0**power for power in range(3, 19, 3)],
        at("2023-04-01"): [0.0] * 16 + [17.0],
        at("2023-05-01"): [5.0] * 17 + [6.0],
    }
    trips_df = create_trips_df(
        spark,
        [
            trip(month, total_amount=total)
            for month, totals in totals_by_month.items()
            for total in totals
        ],
    )
    assert_close(
        compute_sigma_clipped_means(filter_valid_trips(trips_df)),
        {
            month: reference_sigma_clip(totals)
            for month, totals in totals_by_month.items()
        },
    )


@pytest.mark.parametrize(
    ("scale", "extremes", "rounds"),
    [(1, [1e160], 1), (1, [-1e308, 1e308, 1e200], 2), (1e-200, [1], 1)],
)
def test_sigma_clipping_avoids_overflow_and_underflow(spark, scale, extremes, rounds):
    totals = [(8 + n / 10) * scale for n in range(100)] + [*map(float, extremes)]
    [(_, *stats)] = to_tuples(
        compute_sigma_clipped_means(
            filter_valid_trips(
                create_trips_df(spark, [trip(total_amount=total) for total in totals])
            )
        )
    )
    assert stats == pytest.approx(
        [len(totals), rounds, 100, 12.95 * scale, 8 * scale, 17.9 * scale],
        rel=1e-9,
        abs=0,
    )


def test_mix_adjustment_matches_alternating_least_squares(spark, data_dir):
    rows = [row for row in get_billed_trips(data_dir) if None not in route_key(row)]
    totals = np.array([row["total_amount"] for row in rows])
    months, month_idx = np.unique(
        [row["pickup_month"] for row in rows], return_inverse=True
    )
    _, route_idx = np.unique([str(route_key(row)) for row in rows], return_inverse=True)
    month_effects = np.zeros(len(months))
    for _ in range(300):
        route_effects = np.bincount(
            route_idx, totals - month_effects[month_idx]
        ) / np.bincount(route_idx)
        month_effects = np.bincount(
            month_idx, totals - route_effects[route_idx]
        ) / np.bincount(month_idx)
    expected = {
        month: (
            (month_idx == i).sum(),
            totals[month_idx == i].mean(),
            month_effects[i] + route_effects[route_idx].mean(),
        )
        for i, month in enumerate(months)
    }
    assert_close(mix_adjusted_monthly_amount(spark, data_dir), expected)


def test_mix_adjustment_removes_mix_shift_and_is_null_for_disconnected_months(spark):
    def get_adjusted_amounts(*month_zone_pairs: tuple[int, int]) -> list:
        rows = [
            trip(f"2023-0{month}-09", PULocationID=zone, total_amount=10.0 * zone)
            for month, zone in month_zone_pairs
        ]
        return [
            row.adjusted_amount
            for row in compute_mix_adjusted_means(
                filter_valid_trips(create_trips_df(spark, rows))
            ).collect()
        ]

    assert get_adjusted_amounts((1, 1), (3, 1), (3, 5), (4, 5)) == pytest.approx(
        [30.0] * 3
    )
    assert get_adjusted_amounts((1, 1), (3, 1), (4, 5)) == [None] * 3
    assert get_adjusted_amounts((2, 1), (2, 2)) == [15.0]


def reference_page_rank(routes: list[tuple], damping: float) -> dict:
    departures = Counter(origin for origin, _ in routes)
    arrivals = Counter(destination for _, destination in routes)
    zones = departures.keys() | arrivals.keys()
    route_counts = Counter(routes)
    scores = {zone: 1 / len(zones) for zone in zones}
    for _ in range(200):
        dangling_mass = sum(
            score for zone, score in scores.items() if not departures[zone]
        )
        contributions = dict.fromkeys(zones, 0.0)
        for (origin, destination), count in route_counts.items():
            contributions[destination] += scores[origin] * count / departures[origin]
        scores = {
            zone: damping * contributions[zone]
            + (1 - damping + damping * dangling_mass) / len(zones)
            for zone in zones
        }
    return {
        zone: (departures[zone], arrivals[zone], score)
        for zone, score in scores.items()
    }


def test_zone_scores_match_reference_page_rank(spark, data_dir):
    routes = [
        route_key(row)
        for row in get_curated_records(data_dir)
        if None not in route_key(row)
    ]
    assert_close(zone_flow_rank(spark, data_dir), reference_page_rank(routes, 0.85))


@pytest.mark.parametrize("damping", [0, 0.85])
def test_page_rank_converges_for_zones_without_departures_or_arrivals(spark, damping):
    routes = [(1, 2), (1, 2), (1, 3), (2, 1), (2, 2), (4, 1)]
    trips_df = create_trips_df(
        spark,
        [
            trip(PULocationID=origin, DOLocationID=destination)
            for origin, destination in routes
        ],
    )
    assert_close(
        rank_zones(filter_valid_trips(trips_df), damping),
        reference_page_rank(routes, damping),
    )
