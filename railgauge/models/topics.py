"""Topic modelling for complaints.

Posts are too short to mix topics, so each is assigned exactly one. They are clustered by the cosine
distance of their TF-IDF vectors, and each topic is labelled with its most distinctive keywords.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.text import extract_words, remove_complaint_words
from railgauge.models.clustering import with_clusters
from railgauge.operators.posts import distinct_posts, is_complaint
from railgauge.operators.statuses import TRACKED_TERMS
from railgauge.session import materialize

_NUM_HASH_FEATURES = 1 << 13

# URLs, mentions and hashtags are references and carry no information about a post's topic.
_URL_MENTION_HASHTAG_REGEX = r"(?:https?://|[@#])\S*"


def tokenize_complaints(posts: DataFrame) -> DataFrame:
    """Return deduplicated complaints with their date and sorted ``words``, minus stop words."""
    tokens = extract_words(
        F.regexp_replace(
            remove_complaint_words("text"), _URL_MENTION_HASHTAG_REGEX, " "
        ),
        at_least=3,
    )
    stop_words = [*StopWordsRemover.loadDefaultStopWords("italian"), *TRACKED_TERMS]
    filtered_tokens = F.sort_array(
        F.filter(F.array_distinct(tokens), lambda token: ~token.isin(stop_words))
    )
    complaints = posts.filter(is_complaint())
    return distinct_posts(
        complaints,
        F.to_date("created_at").alias("data"),
        filtered_tokens.alias("words"),
    )


def assign_topics(complaints: DataFrame, topics: int) -> DataFrame:
    """Add a ``topic_id`` to each row of the `tokenize_complaints` output."""
    n_complaints = complaints.count()
    if not n_complaints:
        return complaints.withColumn("topic_id", F.lit(0))
    # Terms too rare to identify a topic, such as station names, would otherwise have the top IDF.
    min_doc_freq = max(2, n_complaints // (8 * topics))
    vectorizer = Pipeline(
        stages=[
            HashingTF(
                numFeatures=_NUM_HASH_FEATURES, inputCol="words", outputCol="counts"
            ),
            IDF(minDocFreq=min_doc_freq, inputCol="counts", outputCol="weights"),
            VectorAssembler(inputCols=["weights", "trace"], outputCol="padded"),
            Normalizer(inputCol="padded", outputCol="features"),
        ]
    )
    # A small constant feature keeps cosine distance defined for posts with no informative terms.
    padded = complaints.withColumn("trace", F.lit(0.01))
    features = vectorizer.fit(padded).transform(padded)
    clustered = with_clusters(features, topics, "topic_id", measure="cosine")
    return clustered.select(*complaints.columns, "topic_id")


def summarize_complaint_topics(
    posts: DataFrame, topics: int = 16, max_keywords: int = 4
) -> DataFrame:
    """Return the keywords, complaint count and share of daily complaints per day and topic."""
    assigned = materialize(
        assign_topics(materialize(tokenize_complaints(posts)), topics)
    )
    daily_counts = assigned.groupBy("data", "topic_id").agg(
        F.count("*").alias("complaints")
    )
    share = F.col("complaints") / F.sum("complaints").over(Window.partitionBy("data"))
    return daily_counts.join(
        _extract_topic_keywords(assigned, max_keywords), "topic_id", "left"
    ).select(
        "data",
        "topic_id",
        F.coalesce("keywords", F.lit("")).alias("keywords"),
        "complaints",
        share.alias("complaint_share"),
    )


def _extract_topic_keywords(assigned: DataFrame, max_keywords: int) -> DataFrame:
    """Return the top words found in most of a topic's posts, excluding those common across topics.

    A catch-all topic may have no keywords.
    """
    topic_sizes = assigned.groupBy("topic_id").agg(F.count("*").alias("posts"))
    by_topic_word = assigned.select(
        "topic_id", F.explode("words").alias("word")
    ).groupBy("topic_id", "word")
    in_topic_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    rank_window = Window.partitionBy("topic_id").orderBy(F.desc("score"), "word")
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    # Safe to broadcast: topic_sizes has one row per topic.
    return (
        by_topic_word.count()
        .withColumn("own_share", in_topic_share)
        .join(F.broadcast(topic_sizes), "topic_id")
        .filter((2 * F.col("count") > F.col("posts")) & (3 * F.col("own_share") > 1))
        .withColumn("score", F.col("count") * F.col("own_share"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_keywords)
        .groupBy("topic_id")
        .agg(F.array_join(ranked_words["word"], " ").alias("keywords"))
    )
