"""Hashtag frequency and co-occurrence. Posts and the tags within each post are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.text import normalize_hashtags
from railgauge.operators.joins import skew_join_summary
from railgauge.operators.posts import distinct_posts, is_complaint
from railgauge.session import materialize


def daily_top_hashtags(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most used hashtags per day, with their post and complaint counts."""
    tagged_posts = posts.filter(F.size("hashtags") > 0)
    tag_counts = (
        distinct_posts(
            tagged_posts, F.to_date("created_at").alias("data"), "hashtags", "disagio"
        )
        .select(
            "data", F.explode(normalize_hashtags("hashtags")).alias("tag"), "disagio"
        )
        .groupBy("data", "tag")
        .agg(
            F.count("*").alias("posts"), F.count_if(is_complaint()).alias("complaints")
        )
    )
    # Spark also applies the rank limit before the shuffle, so few rows per day are shuffled.
    rank_window = Window.partitionBy("data").orderBy(F.desc("posts"), "tag")
    return (
        tag_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("data", "place", "tag", "posts", "complaints")
    )


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Count hashtag pairs that share a post; ``lift`` is the observed-to-expected ratio.

    Posts are pre-aggregated by tag set. Pairs are generated within each set rather than by a
    self-join, so the cost of a popular tag is linear in its number of uses.
    """
    tag_sets = materialize(
        distinct_posts(posts, normalize_hashtags("hashtags").alias("tags"), "disagio")
        .groupBy("tags")
        .agg(
            F.count("*").alias("posts"), F.count_if(is_complaint()).alias("complaints")
        )
    )
    later_tags = F.slice("tags", F.col("index") + 2, F.size("tags"))
    pairs = (
        tag_sets.select("*", F.posexplode("tags").alias("index", "tag_a"))
        .select("tag_a", F.explode(later_tags).alias("tag_b"), "posts", "complaints")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("posts").alias("posts"), F.sum("complaints").alias("complaints"))
    )
    tag_counts = (
        tag_sets.select(F.explode("tags").alias("tag"), "posts")
        .groupBy("tag")
        .sum("posts")
    )
    total_posts = tag_sets.agg(F.sum("posts").cast("double")).scalar()
    lift = (
        F.col("posts")
        * total_posts
        / (F.col("posts_a").cast("double") * F.col("posts_b"))
    )
    for side in "ab":
        pairs = skew_join_summary(
            pairs, tag_counts.toDF(f"tag_{side}", f"posts_{side}"), f"tag_{side}"
        )
    return pairs.select("tag_a", "tag_b", "posts", "complaints", lift.alias("lift"))
