"""Approximate aggregations using fixed-size sketches, built before the shuffle and merged after.

Distinct counts use theta sketches. They are exact up to their capacity and, unlike HyperLogLog
sketches, give the same estimate regardless of row order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.operators.posts import is_complaint

# Each sketch retains 2**14 hashes (128 KiB), for a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_delay_percentiles(
    observations: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per origin, to within ``rank_error``."""
    percentiles = F.percentile_approx(
        "ritardo", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        observations.filter(
            F.col("id_origine").isNotNull() & F.col("ritardo").isNotNull()
        )
        .groupBy("id_origine")
        .agg(
            F.count("*").alias("observations"),
            *[
                percentiles[i].alias(name)
                for i, name in enumerate(["p50", "p90", "p99"])
            ],
        )
    )


def build_daily_train_sketches(observations: DataFrame) -> DataFrame:
    """Compute the row count and a theta sketch of train numbers for each day."""
    return observations.groupBy(F.to_date("data_rilevazione").alias("data")).agg(
        F.count("*").alias("observations"),
        F.theta_sketch_agg("numero", _SKETCH_BITS).alias("trains"),
    )


def approx_distinct_trains(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trains per day, week and month from `build_daily_train_sketches` output."""
    period_starts = {
        "day": F.col("data"),
        "week": F.trunc("data", "week"),
        "month": F.trunc("data", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select(F.inline(F.array(*periods)), "observations", "trains")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("observations").alias("observations"),
            F.theta_sketch_estimate(F.theta_union_agg("trains", _SKETCH_BITS)).alias(
                "num_treni"
            ),
        )
    )


def approx_complaining_authors(posts: DataFrame) -> DataFrame:
    """Estimate distinct complaint authors per day and over a trailing seven-day window."""
    # Sketches ignore empty strings, so hash the handle to count an empty one as an author.
    author_hash = F.xxhash64(F.lower("user_screen_name"))
    daily_sketches = (
        posts.filter(is_complaint() & F.col("user_screen_name").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.theta_sketch_agg(author_hash, _SKETCH_BITS).alias("authors"))
    )
    same_day_estimate = F.when(
        F.col("day") == F.col("data"), F.theta_sketch_estimate("authors")
    )
    return (
        daily_sketches.withColumn(
            "data", F.explode(F.sequence("day", F.date_add("day", 6)))
        )
        .groupBy("data")
        .agg(
            F.max(same_day_estimate).alias("authors_1d"),
            F.theta_sketch_estimate(F.theta_union_agg("authors", _SKETCH_BITS)).alias(
                "authors_7d"
            ),
        )
        .filter(F.col("authors_1d").isNotNull())
    )


def approx_frequent_hashtags(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find hashtags that make up at least ``min_share`` of all hashtag occurrences in complaints.

    A frequent-items sketch avoids shuffling the long tail. Its error is less than a tenth of
    ``min_share``, and the threshold is lowered by that much to prevent false negatives, so hashtags
    just below ``min_share`` may also be returned.
    """
    threshold = 0.9 * min_share
    tags = (
        posts.filter(is_complaint())
        .select(F.explode("hashtags").alias("tag"))
        .filter(F.col("tag").isNotNull())
    )
    # Tracking n items bounds the error at 3.5 / n of all occurrences.
    k = int(1 / threshold) + 1
    max_items_tracked = int(40 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.lower("tag"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        tags.agg(top_k.alias("top"), F.count("*").alias("total_uses"))
        .select(F.inline("top").alias("tag", "uses"), "total_uses")
        .filter(F.col("uses") >= threshold * F.col("total_uses"))
    )
