"""Join delays, complaints and rainfall into hourly and daily tables.

Train data is the left side of every join, so periods without train observations are omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.functions.clock import TRAIN_CLOCK_OFFSET_HOURS
from railgauge.operators.delays import compute_hourly_delay
from railgauge.operators.posts import compute_hourly_complaints
from railgauge.operators.punctuality import compute_daily_counts, train_daily_delay
from railgauge.operators.rain import (
    RainGrain,
    hourly_rainfall,
    mean_rain_total,
    compute_sensor_rainfall,
    compute_valid_daily_totals,
)


def join_posts(delays: DataFrame, complaints: DataFrame) -> DataFrame:
    """Left join post metrics to hourly delays. The metrics are null for hours without posts."""
    return delays.join(complaints, "data_ora", "left")


def fill_missing_posts(hourly_metrics: DataFrame) -> DataFrame:
    """Fill null post metrics with 0, since an hour without posts has no complaints."""
    return hourly_metrics.fillna(0, ["somma_disagio", "media_disagio", "num_tweets"])


def join_rainfall(hourly_metrics: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Left join rainfall to hourly metrics. It stays null (unknown) for hours without readings."""
    return hourly_metrics.join(rainfall, "data_ora", "left")


def join_hourly_aggregates(
    delays: DataFrame, complaints: DataFrame, rainfall: DataFrame
) -> DataFrame:
    """Join the hourly delay, complaint and rainfall aggregates into one table."""
    return join_rainfall(fill_missing_posts(join_posts(delays, complaints)), rainfall)


def integrated_hourly(
    observations: DataFrame,
    posts: DataFrame,
    readings: DataFrame,
    sensors: DataFrame,
    offset_hours: int = TRAIN_CLOCK_OFFSET_HOURS,
    rain_grain: RainGrain = "hour",
) -> DataFrame:
    """Build the hourly table, aggregating each source to one row per hour before joining.

    Train timestamps are shifted forward by ``offset_hours``. ``rain_grain`` selects whether
    rainfall is averaged over hourly gauge totals or over individual readings.
    """
    return join_hourly_aggregates(
        compute_hourly_delay(observations, offset_hours),
        compute_hourly_complaints(posts),
        hourly_rainfall(compute_sensor_rainfall(readings, sensors, rain_grain)),
    )


def build_daily_overview(
    observations: DataFrame, posts: DataFrame, readings: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Build daily train, late train, post and complaint counts, with mean valid gauge rainfall."""
    train_counts = compute_daily_counts(
        train_daily_delay(observations), keep_clean_days=True
    )
    complaints = posts.groupBy(F.to_date("created_at").alias("data")).agg(
        F.count("*").alias("num_tweets"), F.sum("disagio").alias("somma_disagio")
    )
    sensor_totals = compute_valid_daily_totals(readings, sensors)
    rainfall = sensor_totals.groupBy("data").agg(mean_rain_total().alias("mm_pioggia"))
    return (
        train_counts.join(complaints, "data", "left")
        .fillna(0, ["num_tweets", "somma_disagio"])
        .join(rainfall, "data", "left")
    )
