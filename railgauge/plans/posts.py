"""Reports on the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import hashtags, mentions, posts
from railgauge.sources.archive import Archive


def hourly_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and complaints per hour, including hours without trains."""
    return posts.compute_hourly_complaints(Archive(spark, data_dir).posts)


def complaint_causes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily complaints by matched complaint stem."""
    return posts.compute_daily_complaint_causes(Archive(spark, data_dir).posts)


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize post and complaint activity per author."""
    return posts.compute_author_activity(Archive(spark, data_dir).posts)


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per day."""
    return hashtags.daily_top_hashtags(Archive(spark, data_dir).posts)


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs, such as a rail line and a complaint topic."""
    return hashtags.hashtag_pairs(Archive(spark, data_dir).posts)


def posts_matched_to_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post that mentions a train to that train's last observed delay."""
    archive = Archive(spark, data_dir)
    return mentions.posts_matched_to_trains(archive.posts, archive.observations)
