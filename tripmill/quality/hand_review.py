"""Sample trips for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.sampling import stratified_sample
from tripmill.quality.evidence import anomaly_conditions
from tripmill.schema import PICKUP
from tripmill.sources.datasets import read_trips


def sample_by_anomaly(trips: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of ``size`` trips per anomaly type, plus ``size`` trips with no anomaly.

    A trip with several anomalies is assigned to the most severe one.
    """
    stratum = F.coalesce(
        *(F.when(condition, name) for name, condition in anomaly_conditions().items()),
        F.lit("ordinary")
    )
    labeled_trips = trips.select(stratum.alias("stratum"), "*")
    return stratified_sample(
        labeled_trips,
        "stratum",
        size,
        seed,
        spread_by=[PICKUP, "trip_distance", "total_amount"],
    )


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 raw trips per stratum."""
    return sample_by_anomaly(read_trips(spark, data_dir))
