"""Typical daily solar profiles, found by k-means on each day's 24 hourly values normalized by the daily total."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from sunledger.errors import DataError
from sunledger.functions.dates import HOURS_PER_DAY
from sunledger.workspace import checkpoint_to_shared_folder

DEFAULT_N_CLUSTERS = 6

# Normalized hourly values are about 0.1, so centroid shifts below this change few cluster assignments.
CENTRE_TOLERANCE = 5e-4
MAX_ITERATIONS = 1000

# Retry with a new seed on non-convergence or an empty cluster. The job fails after this many attempts.
MAX_STARTS = 5


class DayShapeClusters(NamedTuple):
    """``days`` holds each day's cluster and distance to its centroid; ``means`` holds centroids and cluster sizes."""

    days: DataFrame
    means: DataFrame


def _fit_kmeans(shapes_df: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    # The block solver fails when there are fewer distinct shapes than clusters.
    kmeans = KMeans(
        k=n_clusters, tol=CENTRE_TOLERANCE, maxIter=MAX_ITERATIONS, solver="row"
    )
    for attempt in range(MAX_STARTS):
        model = (
            kmeans.setSeed(seed + attempt).setPredictionCol("cluster").fit(shapes_df)
        )
        if model.summary.numIter < MAX_ITERATIONS and all(
            model.summary.clusterSizes[: len(model.clusterCenters())]
        ):
            return model
    raise DataError(
        f"k-means did not settle on {n_clusters} shapes in {MAX_STARTS} starts; ask for fewer"
    )


def cluster_days(
    daily_df: DataFrame, n_clusters: int = DEFAULT_N_CLUSTERS, seed: int = 0
) -> DayShapeClusters:
    """Group complete days with positive total energy into ``n_clusters`` clusters by shape."""
    normalized_df = daily_df.filter("total > 0").selectExpr(
        "station",
        "obs_date",
        "total",
        "transform(hours, value -> value / total) AS shape",
    )
    shapes_df = checkpoint_to_shared_folder(normalized_df).withColumn(
        "features", array_to_vector("shape")
    )
    if shapes_df.isEmpty():
        assignments_df = shapes_df.withColumn("cluster", lit(0))
    else:
        assignments_df = _fit_kmeans(shapes_df, n_clusters, seed).transform(shapes_df)

    # The model's centroids come from the second-to-last assignment, so recompute them from the final one.
    centroids_df = checkpoint_to_shared_folder(
        assignments_df.groupBy("cluster").agg(
            expr("count(*) AS n_days"),
            expr(
                f"array({', '.join(f'avg(shape[{hour}])' for hour in range(HOURS_PER_DAY))}) AS mean_shape"
            ),
        )
    )
    squared_distance = "aggregate(zip_with(shape, mean_shape, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap)"
    # Safe to broadcast: there is only one row per cluster.
    distances_df = assignments_df.join(broadcast(centroids_df), "cluster").selectExpr(
        "station",
        "obs_date",
        "total",
        "cluster",
        f"sqrt({squared_distance}) AS distance",
    )
    return DayShapeClusters(distances_df, centroids_df)
