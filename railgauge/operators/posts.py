"""Complaint metrics from stored posts, by hour, cause and author.

Redelivered posts are stored as duplicate rows. Hourly metrics include the duplicates to stay
consistent with the published table; all other metrics here deduplicate posts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.clock import HOUR, MINUTE, floor_time, hour_bucket
from railgauge.functions.columns import ColumnOrName
from railgauge.functions.rounding import round_share_half_even
from railgauge.functions.text import complaint_flag, find_complaint_stems

# An hour with more complaints than this is a peak.
COMPLAINT_PEAK_THRESHOLD = 4


def is_complaint() -> Column:
    """Return whether a post is flagged as a complaint."""
    return F.col("disagio") == 1


def distinct_posts(posts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select distinct rows of ``id`` and ``columns``. Post text is shuffled only if requested."""
    return posts.select("id", *columns).distinct()


def compute_post_hourly_totals(posts: DataFrame) -> DataFrame:
    """Count rows and complaints per hour. The totals are additive across disjoint batches."""
    return posts.groupBy(hour_bucket("created_at").alias("data_ora")).agg(
        F.sum("disagio").alias("somma_disagio"), F.count("*").alias("num_tweets")
    )


def compute_hourly_complaints(posts: DataFrame) -> DataFrame:
    """Compute the complaint count, complaint share and post count for each hour with posts."""
    return compute_hourly_complaints_from_totals(compute_post_hourly_totals(posts))


def compute_hourly_complaints_from_totals(totals: DataFrame) -> DataFrame:
    """Compute complaint metrics from `compute_post_hourly_totals` output with one row per hour."""
    share = round_share_half_even(F.col("somma_disagio") / F.col("num_tweets"))
    return totals.select(
        "data_ora", "somma_disagio", share.alias("media_disagio"), "num_tweets"
    )


def find_complaint_bursts(
    posts: DataFrame,
    threshold: int = COMPLAINT_PEAK_THRESHOLD,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Find sliding windows with more than ``threshold`` complaints.

    Posts are pre-aggregated per slide interval, so only counts are replicated across windows.
    """
    if window_duration % slide_duration:
        raise ValueError("the length of a window must be a whole number of steps")
    interval_counts = (
        distinct_posts(posts, "created_at", "disagio")
        .groupBy(floor_time("created_at", slide_duration).alias("step"))
        .agg(
            F.count("*").alias("posts"), F.count_if(is_complaint()).alias("complaints")
        )
    )
    window = F.window(
        "step",
        *[
            f"{span.total_seconds():.0f} seconds"
            for span in (window_duration, slide_duration)
        ],
    )
    return (
        interval_counts.groupBy(window)
        .agg(F.sum("posts").alias("posts"), F.sum("complaints").alias("complaints"))
        .filter(F.col("complaints") > threshold)
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "posts",
            "complaints",
        )
    )


def strict_complaint_flag() -> Column:
    """Compute the complaint flag, matching stems only at the start of a word."""
    return complaint_flag("text", at_word_start=True)


def find_complaint_flag_mismatches(posts: DataFrame) -> DataFrame:
    """Find distinct posts whose stored flag differs from `strict_complaint_flag`."""
    flags = posts.select(
        "id",
        "created_at",
        F.col("disagio").alias("old_disagio"),
        strict_complaint_flag().alias("disagio"),
    )
    return flags.filter(F.col("disagio") != F.col("old_disagio")).distinct()


def compute_daily_complaint_causes(posts: DataFrame) -> DataFrame:
    """Compute the post count, single-stem post count and post share per day and complaint stem."""
    lowercased_posts = posts.withColumn("lowered", F.lower("text"))
    stems = find_complaint_stems("lowered").alias("stems")
    stem_set_counts = (
        distinct_posts(lowercased_posts, F.to_date("created_at").alias("data"), stems)
        .groupBy("data", "stems")
        .agg(F.count("*").alias("posts"))
    )
    # Each day has one row per stem set, including the empty set, so this sum covers all posts.
    daily_total = F.sum("posts").over(Window.partitionBy("data"))
    single_stem_posts = F.when(F.size("stems") == 1, F.col("posts")).otherwise(0)
    return (
        stem_set_counts.withColumn("day_posts", daily_total)
        .withColumn("stem", F.explode("stems"))
        .groupBy("data", "stem")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum(single_stem_posts).alias("only_stem_posts"),
            (F.sum("posts") / F.max("day_posts")).alias("post_share"),
        )
    )


def compute_author_activity(posts: DataFrame) -> DataFrame:
    """Compute post and complaint counts and the share of all complaints per lowercased handle."""
    posts_with_author = posts.filter(F.col("user_screen_name").isNotNull())
    total_complaints = (
        distinct_posts(posts_with_author.filter(is_complaint()))
        .agg(F.count("*"))
        .scalar()
    )
    author = F.lower("user_screen_name").alias("author")
    name_sort_key = F.when(F.col("user_name").isNotNull(), F.struct("created_at", "id"))
    return (
        distinct_posts(posts_with_author, author, "user_name", "disagio", "created_at")
        .groupBy("author")
        .agg(
            F.max_by("user_name", name_sort_key).alias("user_name"),
            F.count("*").alias("posts"),
            F.count_if(is_complaint()).alias("complaints"),
            F.count_distinct(F.to_date("created_at")).alias("active_days"),
            F.min("created_at").alias("first_post"),
            F.max("created_at").alias("last_post"),
        )
        .withColumn("complaint_share", F.try_divide("complaints", total_complaints))
    )
