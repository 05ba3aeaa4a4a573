"""Trip segmentation using k-means on log-transformed distance, duration and total amount.

Each k-means iteration scans all trips, so good initialization matters. One pass aggregates the trips into a fine grid,
and the best of several MLlib runs on the weighted cells provides the initial centres. Only one or two iterations over
the full data are then needed.
"""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.operators.curation import combine_with_and, filter_valid_trips
from tripmill.session import materialize
from tripmill.sources.datasets import read_trips

_FEATURE_COLUMNS = {
    "log_distance": "trip_distance",
    "log_minutes": "trip_duration_minutes",
    "log_amount": "total_amount",
}
_CELL_WIDTH = 0.1
_NUM_RESTARTS = 8


def cluster_trips(
    valid_trips: DataFrame,
    num_clusters: int = 6,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Return the cluster centres ordered by amount, each with its cluster size as ``records``.

    Every centre is within ``tolerance`` of its cluster's mean. Fewer than ``num_clusters`` centres are returned only if
    there are fewer distinct points than that.
    """
    has_valid_features = combine_with_and(
        is_finite(column) & (F.col(column) > 0) for column in _FEATURE_COLUMNS.values()
    )
    points = valid_trips.where(has_valid_features).select(
        *(F.log(column).alias(feature) for feature, column in _FEATURE_COLUMNS.items())
    )
    centres = _initialize_centres(_aggregate_to_grid(points), num_clusters, seed)
    cluster_sizes = []
    while len(centres):
        centres = centres[np.lexsort(centres.T)]
        assigned = points.withColumn("segment", _nearest_centre_index(centres))
        cluster_stats = sorted(
            assigned.groupBy("segment")
            .agg(F.count("*"), *map(F.avg, _FEATURE_COLUMNS))
            .collect()
        )
        cluster_sizes = [row[1] for row in cluster_stats]
        means = np.array([row[2:] for row in cluster_stats])
        if len(means) < len(centres) or np.abs(means - centres).max() > tolerance:
            centres = means
        elif (
            len(centres) < num_clusters
            and (split_centres := _split_widest_cluster(assigned, centres)) is not None
        ):
            centres = split_centres
        else:
            break
    columns = {
        "segment": np.arange(1, len(centres) + 1, dtype=np.int32),
        "records": np.array(cluster_sizes, dtype=np.int64),
    }
    return valid_trips.sparkSession.createDataFrame(
        pa.table(columns | dict(zip(_FEATURE_COLUMNS, centres.T, strict=True)))
    )


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster valid trips into six segments that summarize typical trip profiles."""
    return cluster_trips(filter_valid_trips(read_trips(spark, data_dir)))


def _squared_distance(centre: np.ndarray) -> Column:
    diffs = [
        F.col(feature) - value
        for feature, value in zip(_FEATURE_COLUMNS, centre.tolist(), strict=True)
    ]
    return sum(diff * diff for diff in diffs)


def _nearest_centre_index(centres: np.ndarray) -> Column:
    """Return the zero-based index of the nearest centre. Ties resolve to the lowest index."""
    distances = F.array(*map(_squared_distance, centres))
    return F.array_position(distances, F.array_min(distances)) - 1


def _split_widest_cluster(
    assigned: DataFrame, centres: np.ndarray
) -> np.ndarray | None:
    """Replace the widest cluster's centre with its lexicographically smallest and largest points.

    Returns None if every cluster contains only one distinct point.
    """
    point = F.struct(*_FEATURE_COLUMNS)
    bounds = (
        assigned.groupBy("segment")
        .agg(F.min(point).alias("low"), F.max(point).alias("high"))
        .collect()
    )
    widest = max(bounds, key=lambda row: np.linalg.norm(np.subtract(row.high, row.low)))
    if widest.low == widest.high:
        return None
    return np.vstack(
        [np.delete(centres, widest.segment, axis=0), widest.low, widest.high]
    )


def _aggregate_to_grid(points: DataFrame) -> DataFrame:
    """Return the point count (``trips``) and centroid (``features``) of each non-empty grid cell."""
    cell = F.struct(
        *(F.floor(F.col(feature) / _CELL_WIDTH) for feature in _FEATURE_COLUMNS)
    ).alias("cell")
    cells = points.groupBy(cell).agg(
        F.count("*").alias("trips"),
        F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean"),
    )
    return materialize(
        cells.orderBy("cell").select(
            "trips", array_to_vector(F.col("mean")).alias("features")
        )
    )


def _initialize_centres(cells: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    candidates = [cell.features.toArray() for cell in cells.take(num_clusters + 1)]
    if len(candidates) <= num_clusters or num_clusters == 1:
        return np.reshape(candidates[:num_clusters], (-1, len(_FEATURE_COLUMNS)))
    estimators = (
        KMeans(k=num_clusters, weightCol="trips", maxIter=200, tol=0.004, seed=seed + n)
        for n in range(_NUM_RESTARTS)
    )
    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        best_model = min(
            pool.map(lambda estimator: estimator.fit(cells), estimators),
            key=lambda model: model.summary.trainingCost,
        )
    return np.array(best_model.clusterCenters())
