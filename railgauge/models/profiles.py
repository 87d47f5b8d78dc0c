"""Cluster trains by their delay distribution."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.models.clustering import with_clusters
from railgauge.operators.punctuality import LATE_MAX_THRESHOLD, LATE_MEAN_THRESHOLD
from railgauge.session import materialize

SHARE_COLUMNS = ("share_none", "share_small", "share_late", "share_severe")


def build_train_profiles(observations: DataFrame) -> DataFrame:
    """Compute the share of each train's delays in the none, small, late and severe buckets."""
    delay = F.col("ritardo")
    bucket_conditions = (
        delay <= 0,
        delay.between(1, LATE_MEAN_THRESHOLD - 1),
        delay.between(LATE_MEAN_THRESHOLD, LATE_MAX_THRESHOLD - 1),
        delay >= LATE_MAX_THRESHOLD,
    )
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, bucket_conditions, strict=True)
    ]
    return observations.filter(delay.isNotNull()).groupBy("numero").agg(*shares)


def cluster_train_profiles(observations: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each train's delay profile with its k-means ``cluster_id``."""
    profiles = materialize(build_train_profiles(observations))
    features = profiles.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    return with_clusters(features, num_clusters, "cluster_id", starts=5).drop(
        "features"
    )
