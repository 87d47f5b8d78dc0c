"""k-means with multiple restarts to reduce sensitivity to random initialization."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.session import materialize, run_concurrently

_INIT_STEPS = 4


def with_clusters(
    points: DataFrame,
    n_clusters: int,
    output_col: str,
    starts: int = 3,
    measure: str = "euclidean",
) -> DataFrame:
    """Cluster rows by ``features`` and add the zero-based cluster id as ``output_col``.

    Duplicate points are fitted as a single weighted point. Of the ``starts`` seeded runs, the model
    with the most non-empty clusters is selected, with ties broken by lowest training cost.
    """
    weighted = points.groupBy("features").agg(F.count("*").alias("weight"))
    distinct_points = materialize(weighted.sortWithinPartitions("features"))
    n_points = distinct_points.count()
    k = min(n_clusters, n_points)
    if k < 2:
        return points.withColumn(output_col, F.lit(0))
    # MLlib fails if it finds fewer initial centres than requested. Each initialization step samples
    # about 2 * k points, so this is only a risk when there are barely more points than clusters.
    steps = _INIT_STEPS if n_points > 4 * k else k
    columns = {"weightCol": "weight", "predictionCol": output_col}
    kmeans = partial(
        KMeans, k=k, initSteps=steps, maxIter=100, distanceMeasure=measure, **columns
    )
    fits = [partial(kmeans(seed=seed).fit, distinct_points) for seed in range(starts)]
    return min(
        run_concurrently(points.sparkSession, *fits), key=_model_selection_key
    ).transform(points)


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    return -n_non_empty, model.summary.trainingCost
