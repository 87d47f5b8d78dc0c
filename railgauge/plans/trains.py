"""Reports built from the archived train observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import (
    cancellations,
    delays,
    journeys,
    punctuality,
    rain_effects,
)
from railgauge.sources.archive import Archive


def daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and percentages of on-time, late and estimated cancelled trains."""
    return punctuality.compute_daily_punctuality(Archive(spark, data_dir).observations)


def train_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay per train and hour."""
    return delays.train_hourly_delay(Archive(spark, data_dir).observations)


def train_daily_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay, maximum delay and late flag per train and day."""
    return punctuality.train_daily_delay(Archive(spark, data_dir).observations)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical and upper-tail delay by weekday and hour of day."""
    return delays.compute_weekday_hour_profile(Archive(spark, data_dir).observations)


def origin_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly punctuality by origin station."""
    archive = Archive(spark, data_dir)
    return punctuality.compute_origin_punctuality(
        archive.observations, archive.stations
    )


def worst_trains_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently late trains for each origin station."""
    return punctuality.worst_trains_per_origin(Archive(spark, data_dir).observations)


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trains that were late on three or more consecutive operating days."""
    return punctuality.find_late_streaks(Archive(spark, data_dir).observations)


def probable_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular trains missing from each day's observations."""
    return cancellations.find_probable_cancellations(
        Archive(spark, data_dir).observations
    )


def daily_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily cancellations separately from trains missed because of collection gaps."""
    return cancellations.compute_daily_cancellations(
        Archive(spark, data_dir).observations
    )


def train_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per journey with its initial, maximum and final delay."""
    return journeys.train_runs(Archive(spark, data_dir).observations)


def delay_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay increases of at least ten minutes between two closely spaced polls."""
    return journeys.delay_jumps(Archive(spark, data_dir).observations)


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals with no observations, which could be mistaken for cancellations."""
    return journeys.find_collection_gaps(Archive(spark, data_dir).observations)


def train_rain_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train's mean delay in wet and dry hours."""
    archive = Archive(spark, data_dir)
    rain_df = rain_effects.align_rain_to_train_hours(archive.readings, archive.sensors)
    return rain_effects.train_rain_sensitivity(archive.observations, rain_df)
