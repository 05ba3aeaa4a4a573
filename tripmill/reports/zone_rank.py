"""PageRank over taxi zones, which estimates the long-run distribution of cabs from passenger trips.

Trips are scanned once and aggregated to one edge per route. Scores are then propagated along the edges to convergence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.curation import filter_valid_trips
from tripmill.reports.routes import filter_known_routes
from tripmill.schema import ROUTE_KEY
from tripmill.session import materialize
from tripmill.sources.datasets import read_trips

_STEPS_PER_CHECKPOINT = 6

# Maximum L1 distance between the computed scores and the fully converged scores.
_TOLERANCE = 1e-11


def rank_zones(valid_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank ``score``. Scores sum to 1.

    A cab follows one of its zone's outgoing trips with probability ``damping``. Otherwise, or if the zone has no
    departures (a dangling node), it teleports to a uniformly random zone.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must lie in [0, 1), got {damping}")
    routes_df = materialize(
        filter_known_routes(valid_df)
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("origin", "destination", "trips")
    )
    zero = F.lit(0).cast("long")
    endpoints_df = routes_df.select("origin", "trips", zero).union(
        routes_df.select("destination", zero, "trips")
    )
    zones_df = materialize(
        endpoints_df.toDF("location_id", "departures", "arrivals")
        .groupBy("location_id")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return zones_df.join(
        _run_power_iteration(routes_df, zones_df, damping), "location_id"
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's PageRank score, its long-run share of cabs."""
    return rank_zones(filter_valid_trips(read_trips(spark, data_dir)))


def _run_power_iteration(
    routes_df: DataFrame, zones_df: DataFrame, damping: float
) -> DataFrame:
    """Iterate to convergence. The uniform teleport mass only scales the scores, so it is updated once per checkpoint."""
    origins_df = zones_df.select(F.col("location_id").alias("origin"), "departures")
    transition_prob = (damping * F.col("trips") / F.col("departures")).alias("chance")
    edges_df = routes_df.join(origins_df, "origin").select(
        F.col("origin").alias("location_id"), "destination", transition_prob
    )
    edges_df = materialize(edges_df)
    zone_count = max(zones_df.count(), 1)
    contraction_factor = damping**_STEPS_PER_CHECKPOINT
    ranks_df = zones_df.select(
        "location_id",
        "departures",
        F.lit(1 / zone_count).alias("score"),
        F.lit(1.0).alias("change"),
    )
    while True:
        non_dangling_mass = F.sum(F.when(F.col("departures") > 0, F.col("score")))
        total_mass, l1_delta, edge_mass = ranks_df.agg(
            F.sum("score"), F.sum("change"), damping * non_dangling_mass
        ).first()
        ranks_df = ranks_df.withColumn("score", F.col("score") / (total_mass or 1))
        scores_df = ranks_df.select("location_id", "score")
        if (
            not total_mass
            or l1_delta * contraction_factor / (1 - contraction_factor) <= _TOLERANCE
        ):
            return scores_df
        teleport_df = zones_df.select(
            "location_id",
            F.lit((1 - edge_mass / total_mass) / zone_count).alias("score"),
        )
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions_df = edges_df.join(scores_df, "location_id").select(
                "destination", F.col("score") * F.col("chance")
            )
            scores_df = (
                teleport_df.union(contributions_df)
                .groupBy("location_id")
                .agg(F.sum("score").alias("score"))
            )
        updates = {
            "score": F.col("later"),
            "change": F.abs(F.col("later") - F.col("score")),
        }
        joined_df = ranks_df.join(scores_df.toDF("location_id", "later"), "location_id")
        ranks_df = materialize(joined_df.withColumns(updates).drop("later"))
