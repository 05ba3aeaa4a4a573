"""Query plan tests for performance at scale: scan pruning, codegen, skew handling and broadcast size limits."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import to_tuples
from tests.trips import to_arrow_table, create_trips_df, trip, write
from tripmill.models import anomalies
from tripmill.operators import joins, metrics
from tripmill.operators.curation import build_silver
from tripmill.operators.ranks import log_scale_bucket, with_running_totals
from tripmill.plans.curate import write_silver
from tripmill.quality import audits, billing, policies, profiles, repeats, suggestions
from tripmill.reports import fleet_use, revenue, settlement
from tripmill.session import overriding
from tripmill.sources.datasets import read_trips
from tripmill.streaming.layers import curate_feed

# The JVM does not JIT-compile methods above this bytecode size; they run interpreted, which is many times slower.
HUGE_METHOD_LIMIT = 8000


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_metric_scans_four_columns_once_and_skips_outlier_threshold(
    spark, odd_dir
):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            metrics.monthly_amount(build_silver(read_trips(spark, odd_dir)))
        )
    [columns] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) == 4
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert plan.count("Exchange") == 1


def test_hourly_metric_prunes_partitions_outside_target_month(spark, lake):
    write_silver(
        lake.with_inputs(
            bronze=create_trips_df(
                spark, [trip("2023-04-30 10:00"), trip("2023-05-01 10:00")]
            )
        )
    )
    [input_file] = metrics.hourly_passengers(lake.silver.read()).inputFiles()
    assert "pickup_date=2023-05-01" in input_file


@pytest.mark.parametrize(
    "query",
    [
        anomalies.trip_anomaly_scores,
        audits.silver_flag_audit,
        billing.reversal_matching,
        fleet_use.peak_concurrent_trips,
        policies.phantom_rule_sensitivity,
        profiles.column_profile,
        repeats.duplicate_trips,
        revenue.monthly_amount_growth,
        settlement.net_monthly_amount,
        suggestions.suggest_quality_rules,
    ],
    ids=lambda query: query.__name__,
)
def test_query_fits_jit_limit_and_avoids_python_udfs_and_cross_joins(
    spark, odd_dir, query
):
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = query(spark, odd_dir)
        stages = df._jdf.queryExecution().debug().codegenToSeq()
        assert (
            max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
            < HUGE_METHOD_LIMIT
        )
        assert not re.search(
            "Python|CartesianProduct|NestedLoop", get_physical_plan(df)
        )


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, lake, tmp_path, streamed, adaptive
):
    for part in range(8):
        write(
            tmp_path / f"{part}.parquet",
            to_arrow_table([trip(total_amount=n**0.5) for n in range(10_000)]),
        )
    small_partition_conf = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.files.maxPartitionBytes": "1MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with overriding(spark, small_partition_conf):
        if streamed:
            curate_feed(lake, str(tmp_path)).awaitTermination()
        else:
            write_silver(lake.with_inputs(bronze=spark.read.parquet(str(tmp_path))))
    assert lake.silver.read().count() == 80_000
    assert len(lake.silver.read().inputFiles()) >= 4


def test_running_totals_distribute_large_group_across_tasks(spark):
    df = spark.range(1, 20_001).select(
        F.col("id").cast("double").alias("value"), F.lit(1).alias("copies")
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_totals(
            df, [], "value", log_scale_bucket("value"), ["copies"]
        )
        all_totals_match = F.every(F.col("running_copies") == F.col("value"))
        task_stats = to_tuples(
            totals_df.groupBy(F.spark_partition_id().alias("task")).agg(
                F.count("*"), all_totals_match
            )
        )
    assert all(is_correct and count < 5000 for _, count, is_correct in task_stats)


def test_join_side_is_broadcast_only_within_row_limit(spark):
    within_limit_df, over_limit_df = (
        spark.range(100).join(joins.broadcast_if_small(spark.range(10), max_rows), "id")
        for max_rows in (10, 9)
    )
    assert (
        "BroadcastHashJoin" in get_physical_plan(within_limit_df),
        "BroadcastHashJoin" in get_physical_plan(over_limit_df),
    ) == (True, False)
    assert within_limit_df.count() == over_limit_df.count() == 10


@pytest.mark.parametrize(
    "query",
    [repeats.duplicate_trips, billing.reversal_matching, settlement.net_monthly_amount],
)
def test_duplicate_and_reversal_detection_uses_single_scan(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert (plan.count("FileScan"), "Broadcast" in plan) == (1, False)


def test_column_profile_does_not_expand_rows_before_aggregation(spark, odd_dir):
    assert not re.search(
        "Expand|Generate",
        get_physical_plan(profiles.column_profile(spark, odd_dir)).rpartition(
            "Aggregate"
        )[2],
    )
