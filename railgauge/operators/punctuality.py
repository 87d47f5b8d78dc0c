"""Which trains were late or on time on each day.

Days are those of the train clock, unshifted. A *train-day* is one train number on one date.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.clock import day_and_weekday, day_type

# A train is late on a day once its mean or its greatest delay reaches these minutes.
LATE_MEAN_THRESHOLD = 5
LATE_MAX_THRESHOLD = 10


class Timetable(NamedTuple):
    """How many trains are scheduled on each type of day."""

    weekday: int = 2520
    saturday: int = 2280
    sunday: int = 1899


def train_daily_delay(
    observations: DataFrame,
    mean_at: float = LATE_MEAN_THRESHOLD,
    max_at: int = LATE_MAX_THRESHOLD,
) -> DataFrame:
    """The unrounded mean and the greatest delay of each train-day, and whether it ``is_late``."""
    days = train_days(observations, (), mean_at, max_at)
    return days.select("data", "numero", "rit_medio", "rit_max", "is_late")


def train_days(
    observations: DataFrame,
    by: Sequence[str] = (),
    mean_at: float = LATE_MEAN_THRESHOLD,
    max_at: int = LATE_MAX_THRESHOLD,
) -> DataFrame:
    """`train_daily_delay` split further ``by`` some columns, with the totals behind it."""
    mean = F.try_divide(F.sum("ritardo"), F.count("ritardo"))
    is_late = (mean >= mean_at) | (F.max("ritardo") >= max_at)
    return observations.groupBy(
        *by, F.to_date("data_rilevazione").alias("data"), "numero"
    ).agg(
        F.sum("ritardo").alias("delay_sum"),
        F.count("ritardo").alias("delay_count"),
        F.min("data_rilevazione").alias("first_seen"),
        mean.alias("rit_medio"),
        F.max("ritardo").alias("rit_max"),
        F.coalesce(is_late, F.lit(False)).alias("is_late"),
    )


def filter_late_trains(daily: DataFrame) -> DataFrame:
    """The late ones among the rows of `train_daily_delay`."""
    return daily.filter("is_late").drop("is_late")


def count_daily_late_trains(daily: DataFrame) -> DataFrame:
    """The number of late trains on each day that has any."""
    return (
        filter_late_trains(daily)
        .groupBy("data")
        .agg(F.count("*").alias("treni_ritardo"))
    )


def count_daily_trains(daily: DataFrame) -> DataFrame:
    """The exact number of different trains seen on each day."""
    return daily.groupBy("data").agg(F.count("*").alias("num_treni"))


def compute_daily_counts(daily: DataFrame, keep_clean_days: bool = False) -> DataFrame:
    """`daily_train_count` joined with `daily_late_count`, in one pass instead of two.

    A day without a late train is left out unless ``keep_clean_days`` is set.
    """
    counts = daily.groupBy("data").agg(
        F.count("*").alias("num_treni"), F.count_if("is_late").alias("treni_ritardo")
    )
    return counts if keep_clean_days else counts.filter(F.col("treni_ritardo") > 0)


def estimate_cancelled(
    counts: DataFrame, timetable: Timetable = Timetable()
) -> DataFrame:
    """Add ``cancellati``: the scheduled trains not seen, even if a collection gap hid them."""
    trains = F.create_map(
        *[F.lit(value) for item in timetable._asdict().items() for value in item]
    )
    missing = trains[day_type("data")] - F.col("num_treni")
    return counts.withColumn("cancellati", F.greatest(missing, F.lit(0)))


def add_on_time_count(counts: DataFrame) -> DataFrame:
    """Add ``in_orario``: the trains that were seen and not late."""
    return counts.withColumn("in_orario", F.col("num_treni") - F.col("treni_ritardo"))


def add_status_percentages(counts: DataFrame) -> DataFrame:
    """Add the green, yellow and red percentages of a stacked bar, and where the red one starts."""
    total = F.col("in_orario") + F.col("treni_ritardo") + F.col("cancellati")
    colours = {"verde": "in_orario", "giallo": "treni_ritardo", "rosso": "cancellati"}
    shares = {
        colour: F.try_divide(count, total) * 100 for colour, count in colours.items()
    }
    return counts.withColumns(shares).withColumn(
        "rosso_base", F.col("verde") + F.col("giallo")
    )


def compute_daily_punctuality(
    observations: DataFrame,
    timetable: Timetable = Timetable(),
    keep_clean_days: bool = False,
) -> DataFrame:
    """Each day's on-time, late and estimated cancelled trains, as counts and as percentages."""
    counts = compute_daily_counts(train_daily_delay(observations), keep_clean_days)
    days = counts.select(*day_and_weekday("data"), "num_treni", "treni_ritardo")
    return add_status_percentages(
        add_on_time_count(estimate_cancelled(days, timetable))
    )


def find_alert_candidates(
    observations: DataFrame, max_at: int = LATE_MAX_THRESHOLD
) -> DataFrame:
    """The observations whose delay alone makes their train late for the day, as alerts."""
    return observations.filter(F.col("ritardo") >= max_at).select(
        F.to_date("data_rilevazione").alias("data"),
        "numero",
        F.col("data_rilevazione").alias("alert_at"),
        "ritardo",
    )


def get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    """The earliest alert of each train-day, with the greatest delay at that time."""
    first = F.min(F.struct("alert_at", (-F.col("ritardo")).alias("earliness")))
    return alerts.groupBy("data", "numero").agg(
        first["alert_at"].alias("alert_at"), (-first["earliness"]).alias("ritardo")
    )


def compute_origin_punctuality(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """The share of late train-days and the mean delay per origin station and week."""
    weeks = (
        _aggregate_origin_train_days(observations)
        .groupBy("id_origine", F.trunc("data", "week").alias("week_start"))
        .agg(
            F.count("*").alias("train_days"),
            F.count_if("is_late").alias("late_train_days"),
            F.try_divide(F.sum("delay_sum"), F.sum("delay_count")).alias("mean_delay"),
        )
    )
    return weeks.join(stations, F.col("id_origine") == F.col("id"), "left").select(
        "id_origine",
        "week_start",
        "nome",
        "train_days",
        "late_train_days",
        (F.col("late_train_days") / F.col("train_days")).alias("late_share"),
        "mean_delay",
    )


def worst_trains_per_origin(observations: DataFrame, places: int = 3) -> DataFrame:
    """Rank the trains of each origin by their late days, then by their greatest delay."""
    trains = (
        _aggregate_origin_train_days(observations)
        .groupBy("id_origine", "numero")
        .agg(
            F.count_if("is_late").alias("late_days"),
            F.count("*").alias("days_seen"),
            F.max("rit_max").alias("max_delay"),
        )
        .filter(F.col("late_days") > 0)
    )
    # Spark applies the limit on the rank before the shuffle too, so a hub sends only a few rows.
    worst_first = Window.partitionBy("id_origine").orderBy(
        F.desc("late_days"), F.desc("max_delay"), "numero"
    )
    return (
        trains.withColumn("place", F.row_number().over(worst_first))
        .filter(F.col("place") <= places)
        .select("id_origine", "place", "numero", "late_days", "days_seen", "max_delay")
    )


def find_late_streaks(observations: DataFrame, at_least: int = 3) -> DataFrame:
    """The stretches in which a train was late on every day it ran, for ``at_least`` such days."""
    # A train has one row per day here. Its punctual days so far stay the same within a streak.
    by_day = Window.partitionBy("numero").orderBy("data")
    return (
        train_daily_delay(observations)
        .withColumn("streak", F.count_if(~F.col("is_late")).over(by_day))
        .filter("is_late")
        .groupBy("numero", "streak")
        .agg(
            F.min("data").alias("first_day"),
            F.max("data").alias("last_day"),
            F.count("*").alias("late_days"),
            F.max("rit_max").alias("max_delay"),
        )
        .filter(F.col("late_days") >= at_least)
        .drop("streak")
    )


def _aggregate_origin_train_days(observations: DataFrame) -> DataFrame:
    return train_days(
        observations.filter(F.col("id_origine").isNotNull()), ["id_origine"]
    )
