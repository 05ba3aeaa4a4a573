"""Route reports: trip flows between boroughs and the busiest zone-to-zone routes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import rounded_sql
from tripmill.functions.times import pickup_month
from tripmill.operators.curation import CURATION_SQL, filter_valid_trips
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.ranks import exact_quantile
from tripmill.schema import ROUTE_KEY
from tripmill.sources.datasets import read_table, read_trips


def filter_known_routes(trips_df: DataFrame) -> DataFrame:
    return trips_df.where(F.isnotnull("PULocationID") & F.isnotnull("DOLocationID"))


def compute_borough_flows(valid_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Aggregate monthly trips and revenue per borough pair. Zones missing from the lookup get a null borough."""
    lookup_df = broadcast_if_small(
        zones_df.select("location_id", "borough", F.lit(True).alias("known"))
    )
    enriched_df = valid_df
    for prefix, join_key in zip(("pickup", "dropoff"), ROUTE_KEY, strict=True):
        enriched_df = enriched_df.join(
            lookup_df.toDF(join_key, f"{prefix}_borough", f"{prefix}_known"),
            join_key,
            "left",
        )
    return enriched_df.groupBy(pickup_month(), "pickup_borough", "dropoff_borough").agg(
        F.count("*").alias("total_trips"),
        F.count_if(F.isnull("pickup_known") | F.isnull("dropoff_known")).alias(
            "unknown_zone_trips"
        ),
        F.round(F.sum("total_amount"), 2).alias("net_amount"),
    )


def find_busiest_routes(valid_df: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's ``top`` routes by trip count, with their mean total amount and exact median duration.

    The top routes are selected first, so durations only need to be ranked for those routes.
    """
    keys = ["pickup_month", *ROUTE_KEY]
    trips_df = filter_known_routes(valid_df).select(
        pickup_month(), *ROUTE_KEY, "total_amount", "trip_duration_minutes"
    )
    rank_window = Window.partitionBy("pickup_month").orderBy(
        F.desc("total_trips"), *ROUTE_KEY
    )
    top_routes_df = broadcast_if_small(
        trips_df.groupBy(*keys)
        .agg(
            F.count("*").alias("total_trips"),
            F.avg("total_amount").alias("avg_total_amount"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .where(F.col("route_rank") <= top)
    )
    top_route_trips_df = trips_df.join(top_routes_df, keys, "semi")
    medians_df = exact_quantile(top_route_trips_df, keys, "trip_duration_minutes", 0.5)
    median = F.col("quantile").alias("median_duration_minutes")
    return medians_df.join(top_routes_df, keys).select(
        "pickup_month",
        "route_rank",
        *ROUTE_KEY,
        "total_trips",
        "avg_total_amount",
        median,
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trip counts and revenue between boroughs."""
    return compute_borough_flows(
        filter_valid_trips(read_trips(spark, data_dir)),
        read_table(spark, data_dir, "taxi_zones"),
    )


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten busiest routes of each month."""
    return find_busiest_routes(filter_valid_trips(read_trips(spark, data_dir)))


BOROUGH_FLOWS_SQL = f"""
WITH {CURATION_SQL}
SELECT pickup_month, origin.borough AS pickup_borough, destination.borough AS dropoff_borough, count(*) AS total_trips,
    count(*) FILTER (origin.location_id IS NULL OR destination.location_id IS NULL) AS unknown_zone_trips,
    {rounded_sql("sum(total_amount)")} AS net_amount
FROM kept
LEFT JOIN taxi_zones AS origin ON PULocationID = origin.location_id
LEFT JOIN taxi_zones AS destination ON DOLocationID = destination.location_id
GROUP BY pickup_month, pickup_borough, dropoff_borough
"""

BUSIEST_ROUTES_SQL = f"""
WITH {CURATION_SQL}
SELECT pickup_month,
    (row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, PULocationID, DOLocationID))::INTEGER
        AS route_rank,
    PULocationID, DOLocationID, count(*) AS total_trips, avg(total_amount) AS avg_total_amount,
    list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_duration_minutes
FROM kept WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY pickup_month, PULocationID, DOLocationID QUALIFY route_rank <= 10
"""
