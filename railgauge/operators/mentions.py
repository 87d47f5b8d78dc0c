"""Match posts that mention a train to that train's observations around the same time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.clock import MINUTE, floor_time, shift_hours
from railgauge.functions.text import named_trains
from railgauge.operators.joins import skew_join_summary
from railgauge.operators.journeys import compute_train_poll_delay
from railgauge.operators.timeline import as_of_join
from railgauge.session import materialize

# Maximum time difference between a post and a matching observation.
MENTION_TOLERANCE = 30 * MINUTE


def extract_train_mentions(posts: DataFrame) -> DataFrame:
    """Return one row per post and mentioned train number, without deduplicating posts."""
    train_number = F.explode(named_trains("text")).alias("numero")
    return posts.select("id", train_number, "created_at", "disagio")


def posts_matched_to_trains(
    posts: DataFrame, observations: DataFrame, tolerance: timedelta = MENTION_TOLERANCE
) -> DataFrame:
    """As-of join each mention to the train's last known delay; null if none within ``tolerance``.

    Few observations are close to a post, so a semi join filters out the rest before sorting.
    """
    mentions = materialize(extract_train_mentions(posts).distinct())
    posted_at = F.col("created_at")
    mention_slots = mentions.select(
        "numero", _explode_overlapping_slots(posted_at - tolerance, tolerance)
    ).distinct()
    known_delays = _with_slot(
        observations.filter(F.col("ritardo").isNotNull()), tolerance
    )
    delays = compute_train_poll_delay(
        skew_join_summary(known_delays, mention_slots, ["numero", "slot"], "left_semi")
    ).select(
        "numero",
        shift_hours("data_rilevazione").alias("created_at"),
        F.col("data_rilevazione").alias("observed_at"),
        "ritardo",
    )
    matched = as_of_join(mentions, delays, ["numero"], "created_at", tolerance)
    return matched.select(
        "id", "numero", "created_at", "disagio", "observed_at", "ritardo"
    )


def find_observations_near_mentions(
    mentions: DataFrame,
    observations: DataFrame,
    tolerance: timedelta = MENTION_TOLERANCE,
) -> DataFrame:
    """Find a mentioned train's distinct observations up to ``tolerance`` before or after the post.

    The join key includes a time slot to avoid joining each post to the train's full history.
    """
    earliest = F.col("created_at") - tolerance
    latest = F.col("created_at") + tolerance
    distinct_mentions = mentions.select("id", "numero", "created_at").distinct()
    delays = observations.select("numero", "data_rilevazione", "ritardo").distinct()
    return (
        distinct_mentions.select(
            "*", _explode_overlapping_slots(earliest, 2 * tolerance)
        )
        .join(_with_slot(delays, 2 * tolerance), ["numero", "slot"])
        .filter(shift_hours("data_rilevazione").between(earliest, latest))
        .select("id", "numero", "data_rilevazione", "ritardo", "created_at")
    )


def _explode_overlapping_slots(start: Column, slot_duration: timedelta) -> Column:
    """Explode into the two time slots that overlap ``[start, start + slot_duration]``."""
    first_slot = floor_time(start, slot_duration)
    return F.explode(F.array(first_slot, first_slot + slot_duration)).alias("slot")


def _with_slot(observations: DataFrame, slot_duration: timedelta) -> DataFrame:
    return observations.withColumn(
        "slot", floor_time(shift_hours("data_rilevazione"), slot_duration)
    )
