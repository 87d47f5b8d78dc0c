"""Identify the trains missing on each day; the daily report only estimates their count.

A train is *regular* for a day type if it was seen on more than half of the observed days of that
type. The date arrays collected below are bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.functions.clock import MINUTE, POLL_INTERVAL, day_type
from railgauge.operators.joins import skew_join_summary
from railgauge.session import materialize

_TRAIN_KEY = ["numero", "day_type"]


def find_probable_cancellations(observations: DataFrame) -> DataFrame:
    """Return one row per observed day and regular train that is missing on that day."""
    train_days = observations.select(
        "numero", F.to_date("data_rilevazione").alias("data")
    ).distinct()
    return _find_regular_trains(train_days).select(
        F.explode(F.array_except("covered", "seen")).alias("data"),
        *_TRAIN_KEY,
        F.size("seen").cast("bigint").alias("days_seen"),
        F.size("covered").cast("bigint").alias("days_covered"),
    )


def compute_daily_cancellations(observations: DataFrame) -> DataFrame:
    """Count missing regular trains for each date in the data's range, including dates with no data.

    A train's typical slots are the ten-minute slots in which it is seen more than half as often as
    in its most frequent one. A missing train counts as ``cancelled`` if most of those slots have
    poll data that day. Otherwise it falls in a coverage gap and counts as ``unobservable``.
    """
    timestamp = F.col("data_rilevazione")
    slot = F.floor(
        (60 * F.hour(timestamp) + F.minute(timestamp)) / (POLL_INTERVAL / MINUTE)
    )
    by_train_day = observations.groupBy("numero", F.to_date(timestamp).alias("data"))
    train_days = materialize(by_train_day.agg(F.collect_set(slot).alias("slots")))
    calendar = train_days.agg(F.sequence(F.min("data"), F.max("data")).alias("dates"))
    observed_days = (
        train_days.select("data", F.posexplode("slots").alias("place", "slot"))
        .groupBy("data")
        .agg(
            F.count_if(F.col("place") == 0).alias("trains"),
            F.collect_set("slot").alias("slots"),
        )
    )
    daily_coverage = calendar.select(F.explode("dates").alias("data")).join(
        observed_days, "data", "left"
    )
    daily_coverage = daily_coverage.select(
        "data",
        F.coalesce("trains", F.lit(0)).alias("num_treni"),
        F.coalesce("slots", F.array()).alias("polled"),
    )
    missing_trains = (
        _find_regular_trains(train_days)
        .join(_find_typical_slots(train_days), _TRAIN_KEY)
        .withColumn("dates", F.array_except(calendar.scalar(), "seen"))
        .select("day_type", "typical", F.explode("dates").alias("data"))
        .filter(day_type("data") == F.col("day_type"))
    )
    has_poll_coverage = 2 * F.array_size(
        F.array_intersect("typical", "polled")
    ) > F.size("typical")
    return (
        skew_join_summary(missing_trains, daily_coverage, "data")
        .unionByName(daily_coverage, allowMissingColumns=True)
        .groupBy("data", F.size("polled").alias("polled_slots"), "num_treni")
        .agg(
            F.count_if(has_poll_coverage).alias("cancelled"),
            F.count_if(~has_poll_coverage).alias("unobservable"),
        )
    )


def _find_regular_trains(train_days: DataFrame) -> DataFrame:
    """Return regular trains per day type, with their ``seen`` dates and all ``covered`` dates."""
    trains = train_days.groupBy("numero", day_type("data").alias("day_type")).agg(
        F.collect_list("data").alias("seen")
    )
    covered_dates = (
        trains.select("day_type", F.explode("seen").alias("data"))
        .groupBy("day_type")
        .agg(F.collect_set("data").alias("covered"))
    )
    # There are three day types, so at most three rows are broadcast.
    trains = trains.join(F.broadcast(covered_dates), "day_type")
    return trains.filter(2 * F.size("seen") > F.size("covered"))


def _find_typical_slots(train_days: DataFrame) -> DataFrame:
    slot_counts = F.collect_list(F.struct("slot", "count"))
    frequent_slots = F.filter("counts", lambda slot: 2 * slot["count"] > F.col("most"))
    return (
        train_days.select(
            "numero",
            day_type("data").alias("day_type"),
            F.explode("slots").alias("slot"),
        )
        .groupBy(*_TRAIN_KEY, "slot")
        .count()
        .groupBy(*_TRAIN_KEY)
        .agg(slot_counts.alias("counts"), F.max("count").alias("most"))
        .select(*_TRAIN_KEY, frequent_slots["slot"].alias("typical"))
    )
