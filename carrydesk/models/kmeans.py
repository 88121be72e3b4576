"""K-means on grid-binned data, so the cost per iteration is independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.session import checkpoint, run_concurrently

CELLS_PER_AXIS = 512
NUM_RESTARTS = 3

Centroid = tuple[float, ...]


def fit_centroids(df: DataFrame, features: Sequence[str], k: int) -> list[Centroid]:
    """Fit at most `k` centroids on one or two `features` and return them in ascending order.

    Rows are first binned into the cells of a fine grid. K-means then runs on the weighted cells
    with several seeds, and the model with the lowest training cost is kept.
    """
    ranges = df.agg(*(F.max(name) - F.min(name) for name in features)).first()
    if ranges[0] is None:
        return []
    cell_width = max(ranges) / CELLS_PER_AXIS or 1.0
    cells = checkpoint(
        df.groupBy(*(F.floor(F.col(name) / cell_width) for name in features))
        .agg(F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("weight"))
        .orderBy("mean")
        .select(array_to_vector(F.col("mean")).alias("features"), "weight")
    )
    if len(first_cells := cells.take(k + 1)) <= k:
        return sorted(tuple(cell.features.tolist()) for cell in first_cells)
    estimators = [
        KMeans(k=k, seed=seed, weightCol="weight", tol=cell_width)
        for seed in range(NUM_RESTARTS)
    ]
    models = run_concurrently(
        df.sparkSession, [partial(estimator.fit, cells) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        {tuple(centroid.tolist()) for centroid in best_model.clusterCenters()}
    )


def nearest_centroid(centroids: Sequence[Centroid], features: Sequence[str]) -> Column:
    """Return the index of the centroid closest to each row."""
    distances = F.array(
        *(
            sum((F.col(name) - coord) ** 2 for name, coord in zip(features, centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
