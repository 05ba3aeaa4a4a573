import pytest

from tripmill.session import overriding


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table query plans by disabling broadcast joins and forcing skewed join partitions to split."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
    }
    with overriding(spark, spark_conf):
        yield
