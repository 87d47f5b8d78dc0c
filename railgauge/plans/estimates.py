"""Approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.jobs.maintenance import store_train_sketches
from railgauge.operators import rain_effects, sketches
from railgauge.sources.archive import Archive
from railgauge.sources.warehouse import Warehouse


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delay percentiles per origin station."""
    return sketches.approx_delay_percentiles(Archive(spark, data_dir).observations)


def approx_distinct_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct train counts per day, week and month from stored daily sketches."""
    observations = Archive(spark, data_dir).observations
    daily_sketches = store_train_sketches(observations, Warehouse.scratch(spark))
    return sketches.approx_distinct_trains(daily_sketches)


def approx_complaining_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct complaint authors per day and over the trailing week."""
    return sketches.approx_complaining_authors(Archive(spark, data_dir).posts)


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which hashtags account for at least 1% of hashtag usage in complaints."""
    return sketches.approx_frequent_hashtags(Archive(spark, data_dir).posts)


def bootstrap_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional delay in rainy hours, with a 95% bootstrap confidence interval."""
    archive = Archive(spark, data_dir)
    rain = rain_effects.align_rain_to_train_hours(archive.readings, archive.sensors)
    return rain_effects.bootstrap_rain_effect(archive.observations, rain)
