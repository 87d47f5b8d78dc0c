"""Logistic regression that handles empty, small or single-class training sets."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic(
    samples: DataFrame,
    default_inputs: dict[str, Column],
    featurizer: Transformer,
    reg_param: float,
) -> PipelineModel:
    """Fit a pipeline that predicts ``label`` from the featurizer's ``features`` column.

    ``default_inputs`` maps each featurizer input to a neutral value. One pseudo-sample with these
    values is added per class, as in Laplace smoothing, so both classes are always present.
    """
    priors = (
        samples.sparkSession.range(2, numPartitions=1)
        .toDF("label")
        .withColumns(default_inputs)
    )
    smoothed = samples.select(
        F.col("label").cast("bigint"), *default_inputs
    ).unionByName(priors)
    regression = LogisticRegression(regParam=reg_param, maxIter=25, tol=1e-4)
    return Pipeline(stages=[featurizer, regression]).fit(smoothed)


def positive_probability() -> Column:
    """Extract the positive-class probability from a fitted model's output."""
    return vector_to_array(F.col("probability"))[1]
