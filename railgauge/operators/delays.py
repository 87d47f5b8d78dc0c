"""Hourly train delay aggregations.

Delays are first averaged per train and hour and rounded to whole minutes, so trains are weighted
equally regardless of how often they were polled. Duplicate rows count, and null delays are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.clock import (
    TRAIN_CLOCK_OFFSET_HOURS,
    hour_bucket,
    shift_hours,
    weekday_name,
)
from railgauge.functions.rounding import round_half_away, rounded_mean
from railgauge.partitioning import repartition_for_grouping


def compute_train_hourly_totals(
    observations: DataFrame, offset_hours: int = 0
) -> DataFrame:
    """Sum and count the delays per train and hour. The totals are additive across batches."""
    hour = shift_hours(hour_bucket("data_rilevazione"), offset_hours).alias("data_ora")
    group_keys = ["data_ora", "numero"]
    repartitioned = repartition_for_grouping(
        observations.select(hour, "numero", "ritardo"), *group_keys
    )
    return repartitioned.groupBy(group_keys).agg(
        F.count("*").alias("observations"),
        F.sum("ritardo").alias("delay_sum"),
        F.count("ritardo").alias("delay_count"),
    )


def train_hourly_delay(observations: DataFrame) -> DataFrame:
    """Compute the rounded mean delay ``rit`` per train and unshifted hour, or null if unknown."""
    totals = compute_train_hourly_totals(observations)
    return totals.select(
        "data_ora", "numero", "observations", _rounded_mean_delay().alias("rit")
    )


def compute_non_null_train_hourly_delay(observations: DataFrame) -> DataFrame:
    """Return the `train_hourly_delay` rows that have a non-null delay."""
    with_delay = observations.filter(F.col("ritardo").isNotNull())
    return train_hourly_delay(with_delay).drop("observations")


def compute_hourly_delay(
    observations: DataFrame, offset_hours: int = TRAIN_CLOCK_OFFSET_HOURS
) -> DataFrame:
    """Compute the mean delay, total delay and train count per hour, shifted by ``offset_hours``."""
    return compute_hourly_delay_from_totals(
        compute_train_hourly_totals(observations, offset_hours)
    )


def compute_hourly_delay_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the `compute_hourly_delay` result from `compute_train_hourly_totals` output.

    The input must have one row per train and hour.
    """
    return (
        totals.withColumn("rit", _rounded_mean_delay())
        .groupBy("data_ora")
        .agg(
            rounded_mean("rit", 2).alias("ritardo_medio"),
            F.sum("rit").alias("somma_ritardi"),
            F.count("*").alias("num_treni"),
        )
    )


def compute_weekday_hour_profile(observations: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile train-hour delay per weekday and hour of day.

    There are only 168 groups, so each is very large. Exact percentiles are computed from hourly
    histograms with one-minute bins, which stay small regardless of the number of trains.
    """
    group_keys = ["giorno", "hour_of_day"]
    histogram = (
        compute_non_null_train_hourly_delay(observations)
        .groupBy("data_ora", "rit")
        .agg(F.count("*").alias("cases"))
        .withColumns(
            {"giorno": weekday_name("data_ora"), "hour_of_day": F.hour("data_ora")}
        )
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "cases_so_far": F.sum("cases").over(group_window.orderBy("rit")),
            "all_cases": F.sum("cases").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("cases_so_far") * 100 >= F.col("all_cases") * percent
        return F.min(F.when(reaches_percentile, F.col("rit")))

    return cumulative.groupBy(*group_keys).agg(
        F.sum("cases").alias("train_hours"),
        (F.sum(F.col("rit") * F.col("cases")) / F.sum("cases")).alias("mean_delay"),
        percentile(50).alias("median_delay"),
        percentile(90).alias("p90_delay"),
    )


def _rounded_mean_delay() -> Column:
    return round_half_away("delay_sum", "delay_count")
