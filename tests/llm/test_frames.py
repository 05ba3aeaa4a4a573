import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import bag
from tripmill.llm.frames import (
    cluster_by_key,
    store,
    with_prefix_sums,
    with_group_aggregates,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_skewed_df(spark):
    return spark.range(0, 9000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    )


def count_partitions_by_key(df):
    partition_ids_df = store(df.withColumn("task", F.spark_partition_id()))
    return dict(partition_ids_df.groupBy("key").agg(F.count_distinct("task")).collect())


def test_prefix_sums_accumulate_across_range_partitions(spark):
    rows = [
        ("hot" if n % 3 else None if n % 2 else "cold", n, n % 7) for n in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, n long, amount long")
    result_df = with_prefix_sums(df, ["key"], ["n"], before=F.col("amount"))
    expected = [
        (
            key,
            n,
            sum(amount for other_key, m, amount in rows if other_key == key and m < n),
        )
        for key, n, _ in rows
    ]
    assert bag(result_df.select("key", "n", "before")) == bag(expected)


def test_group_aggregates_spread_hot_key_across_partitions(spark):
    assert (
        count_partitions_by_key(
            with_group_aggregates(create_skewed_df(spark), "key", F.max("id"))
        )[-1]
        >= 4
    )


def test_cluster_by_key_colocates_keys_after_skew_join(spark):
    joined_df = create_skewed_df(spark).join(
        spark.createDataFrame([(7,)], "key long"), "key", "anti"
    )
    assert set(count_partitions_by_key(cluster_by_key(joined_df, "key")).values()) == {
        1
    }
