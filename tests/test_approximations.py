"""Check that sketches and samples match exact results within their stated error bounds."""

import math
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    assert_within_rank_error,
    get_numeric_values,
    records,
    run_duckdb_query,
    to_tuples,
)
from tests.trips import create_trips_df, get_curated_records, edge_case_trips
from tripmill.operators.curation import CURATION_SQL
from tripmill.operators.sampling import stratified_sample
from tripmill.quality import evidence, hand_review, profiles
from tripmill.schema import MEASURE_COLUMNS, PICKUP, SOURCE_COLUMNS


def test_null_passenger_quantiles_are_within_rank_error(spark, data_dir):
    trips = records(
        run_duckdb_query(
            data_dir,
            f"WITH {CURATION_SQL} SELECT * FROM judged WHERE passenger_count IS NULL",
        )
    )
    result = evidence.null_passenger_quantiles(spark, data_dir).collect()
    assert tuple(row.measure for row in result) == MEASURE_COLUMNS
    for row in result:
        values = get_numeric_values(trips, row.measure)
        assert row.records == len(values)
        assert_within_rank_error(row.p50, values, 0.5, 0.001)
        assert_within_rank_error(row.p75, values, 0.75, 0.001)


def test_segment_quantiles_are_within_rank_error(spark, data_dir):
    values_by_segment = defaultdict(list)
    for row in get_curated_records(data_dir):
        for measure in MEASURE_COLUMNS:
            for value in get_numeric_values([row], measure):
                values_by_segment[
                    row["PULocationID"], row["payment_type"], measure
                ].append(value)
    result = to_tuples(profiles.approx_segment_quantiles(spark, data_dir))
    assert Counter(row[:4] for row in result) == Counter(
        (*key, len(values)) for key, values in values_by_segment.items()
    )
    for row in result:
        for estimate, quantile in zip(row[4:], (0.5, 0.75, 0.95), strict=True):
            assert_within_rank_error(
                estimate, values_by_segment[row[:3]], quantile, 0.01
            )


def test_cardinalities_are_within_five_percent(spark, data_dir):
    counts_sql = " UNION ALL ".join(
        f"SELECT load_month, '{column}' AS name, count({column}) AS filled, count(DISTINCT {column}) AS different "
        "FROM loads GROUP BY load_month"
        for column in SOURCE_COLUMNS
    )
    loads_sql = "SELECT *, unnest([strftime(ingestion_timestamp, '%Y-%m'), 'all']) AS load_month FROM trips"
    exact = {
        row[:3]: row[3]
        for row in to_tuples(
            run_duckdb_query(data_dir, f"WITH loads AS ({loads_sql}) {counts_sql}")
        )
    }
    estimated = {
        row[:3]: row[3]
        for row in to_tuples(profiles.approx_column_cardinality(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - exact_count) <= max(0.05 * exact_count, 2)
        for key, exact_count in exact.items()
    )


def test_sample_draws_source_rows_from_each_stratum_across_full_period(
    spark, sample_dir
):
    stratum_sql = """
        CASE WHEN total_amount < 0 THEN 'negative_amount' WHEN trip_distance = 0 THEN 'zero_distance'
            WHEN passenger_count IS NULL THEN 'null_passengers' WHEN passenger_count = 0 THEN 'zero_passengers'
            ELSE 'ordinary' END"""
    population = run_duckdb_query(
        sample_dir, f"SELECT {stratum_sql} AS stratum, * FROM trips"
    )
    sample = hand_review.stratified_review_sample(spark, sample_dir).toArrow()
    assert Counter(to_tuples(sample)) <= Counter(to_tuples(population))
    stratum_sizes = Counter(population["stratum"].to_pylist())
    assert Counter(sample["stratum"].to_pylist()) == {
        name: min(size, 200) for name, size in stratum_sizes.items()
    }
    for name in stratum_sizes:
        sample_times, population_times = (
            sorted(
                time
                for stratum, time in to_tuples(table.select(["stratum", PICKUP]))
                if stratum == name and time
            )
            for table in (sample, population)
        )
        assert all(
            abs(
                i / len(sample_times)
                - bisect_left(population_times, time) / len(population_times)
            )
            < 0.2
            for i, time in enumerate(sample_times)
        )


def test_sample_is_independent_of_row_order(spark):
    rows = edge_case_trips()
    shuffled_df = create_trips_df(
        spark, random.Random(1).sample(rows, len(rows))
    ).repartition(5)
    assert_same_rows(
        hand_review.sample_by_anomaly(create_trips_df(spark, rows), 40),
        hand_review.sample_by_anomaly(shuffled_df, 40),
    )


def test_duplicate_rows_are_sampled_at_same_rate_as_distinct_rows(spark):
    """Each of 200 strata has 100 duplicates among 300 rows, so the duplicate count in a sample of 30 is hypergeometric."""
    population_df = spark.range(60_000).selectExpr(
        "id % 200 AS stratum", "greatest(id DIV 200, 99) AS value"
    )
    sample_df = stratified_sample(population_df, "stratum", 30)
    stratum_counts_df = sample_df.groupBy("stratum").agg(
        F.count("*").alias("size"), F.count_if(F.col("value") == 99).alias("copies")
    )
    sizes, mean, stddev = stratum_counts_df.agg(
        F.collect_set("size"), F.avg("copies"), F.stddev("copies")
    ).first()
    assert sizes == [30]
    assert abs(mean - 10) < 0.6
    assert abs(stddev - math.sqrt(30 * 1 / 3 * 2 / 3 * 270 / 299)) < 0.4
