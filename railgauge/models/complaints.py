"""A classifier trained with complaint stems masked, to find complaints that the stems miss."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.text import extract_words, remove_complaint_words
from railgauge.models.logistic import fit_logistic, positive_probability
from railgauge.operators.posts import distinct_posts

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_HASH_FEATURES = 1 << 16


def tokenize_masked_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts and split their full text into ``words`` that contain no complaint stem."""
    words = F.array_distinct(extract_words(remove_complaint_words("text")))
    return distinct_posts(posts, "created_at", "disagio", words.alias("words"))


@dataclass(frozen=True)
class ComplaintClassifier:
    """A logistic regression on binary bag-of-words features."""

    classifier: PipelineModel

    @classmethod
    def fit(cls, posts: DataFrame) -> ComplaintClassifier:
        """Train on the output of `tokenize_masked_posts`, using the stored flag as the label."""
        hasher = HashingTF(
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
            inputCol="words",
            outputCol="features",
        )
        empty_row = {"words": F.array().cast("array<string>")}
        return cls(
            fit_logistic(
                posts.withColumn("label", F.col("disagio")), empty_row, hasher, 0.05
            )
        )

    def score(self, posts: DataFrame) -> DataFrame:
        """Add ``complaint_score``, from 0 to 1, to the output of `tokenize_masked_posts`."""
        scored = self.classifier.transform(posts)
        return scored.select(
            *posts.columns, positive_probability().alias("complaint_score")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.classifier.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ComplaintClassifier:
        """Load a saved model."""
        return cls(PipelineModel.read().session(spark).load(path))
