"""Views of the hourly table: chart series, coverage, trends and disruption episodes.

The hourly table has at most 8,784 rows per year regardless of source volume, which bounds the size
of every window partition in this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railgauge.functions.clock import HOUR, epoch_micros, to_microseconds
from railgauge.operators.posts import COMPLAINT_PEAK_THRESHOLD
from railgauge.operators.timeline import add_lookback_columns, assign_session_ids

CHART_MEASURES = (
    "ritardo_medio",
    "somma_ritardi",
    "num_treni",
    "num_tweets",
    "somma_disagio",
    "mm_pioggia",
)

# Minimum rainfall classified as heavy, in millimetres per hour.
HEAVY_RAIN_THRESHOLD = 2.5


def valid_rain() -> Column:
    """Return the hourly rainfall, or null if a sensor fault value made it negative."""
    return F.when(F.col("mm_pioggia") >= 0, F.col("mm_pioggia"))


def unpivot_hourly_measures(
    hourly: DataFrame, measures: Sequence[str] = CHART_MEASURES
) -> DataFrame:
    """Unpivot to one numbered row per measure and hour, in chart order, keeping null values."""
    value_cols = [F.col(name).cast("double").alias(name) for name in measures]
    points = hourly.unpivot("data_ora", value_cols, "measure", "measure_value")
    point_no = (
        F.row_number().over(Window.partitionBy("measure").orderBy("data_ora")) - 1
    )
    numbered = points.withColumn("point_no", point_no.cast("bigint"))
    return numbered.select("measure", "data_ora", "point_no", "measure_value").orderBy(
        "measure", "data_ora"
    )


def find_complaint_peaks(
    hourly: DataFrame, threshold: int = COMPLAINT_PEAK_THRESHOLD
) -> DataFrame:
    """Return the mean delay and complaint count for hours with over ``threshold`` complaints."""
    peaks = hourly.filter(F.col("somma_disagio") > threshold)
    return peaks.select("data_ora", "ritardo_medio", "somma_disagio")


def compute_daily_coverage(hourly: DataFrame) -> DataFrame:
    """Count the hours with train, post and rainfall data for each date in the hourly table."""
    return hourly.groupBy(F.to_date("data_ora").alias("data")).agg(
        F.count("*").alias("num_hours"),
        F.count_if(F.col("num_tweets") > 0).alias("post_hours"),
        F.count("mm_pioggia").alias("rain_hours"),
    )


def compute_rolling_hourly_trends(hourly: DataFrame) -> DataFrame:
    """Compute rolling means of delay, complaints and rainfall over a trailing 24-hour range."""
    lookback = 23 * HOUR

    def build_rolling_columns(block_window: WindowSpec) -> dict[str, Column]:
        rolling_window = block_window.orderBy("micros").rangeBetween(
            -to_microseconds(lookback), 0
        )
        return {
            "num_hours": F.count("*").over(rolling_window),
            "ritardo_24h": F.avg("ritardo_medio").over(rolling_window),
            "disagio_24h": F.avg("somma_disagio").over(rolling_window),
            "pioggia_24h": F.avg(valid_rain()).over(rolling_window),
        }

    with_micros = hourly.withColumn("micros", epoch_micros("data_ora"))
    return add_lookback_columns(
        with_micros, [], "data_ora", lookback, build_rolling_columns
    ).select("data_ora", "num_hours", "ritardo_24h", "disagio_24h", "pioggia_24h")


def compute_delay_by_rain_class(
    hourly: DataFrame, heavy_threshold: float = HEAVY_RAIN_THRESHOLD
) -> DataFrame:
    """Aggregate delays and complaints by rain class (dry, light, heavy, unknown) and hour of day."""
    rain = valid_rain()
    rain_class = (
        F.when(rain.isNull(), "unknown")
        .when(rain == 0, "dry")
        .when(rain < heavy_threshold, "light")
        .otherwise("heavy")
    )
    hour_of_day = F.hour("data_ora").alias("hour_of_day")
    return hourly.groupBy(rain_class.alias("rain_class"), hour_of_day).agg(
        F.count("*").alias("num_hours"),
        F.sum("num_treni").alias("train_hours"),
        F.avg("ritardo_medio").alias("mean_delay"),
        F.avg("somma_disagio").alias("complaints_per_hour"),
        F.try_divide(F.sum("somma_disagio"), F.sum("num_tweets")).alias(
            "complaint_share"
        ),
    )


def find_disruption_episodes(hourly: DataFrame, factor: float = 2) -> DataFrame:
    """Find consecutive hours whose total delay exceeds ``factor`` times the hour-of-day median."""
    delay = F.col("somma_ritardi")
    median_delay = F.median(delay).over(Window.partitionBy(F.hour("data_ora")))
    is_disrupted = (delay > 0) & (delay > factor * F.col("usual"))
    disrupted = hourly.withColumn("usual", median_delay).filter(is_disrupted)
    return (
        assign_session_ids(disrupted, [], "data_ora", "data_ora", HOUR)
        .groupBy("session")
        .agg(
            F.min("data_ora").alias("first_hour"),
            F.max("data_ora").alias("last_hour"),
            F.count("*").alias("num_hours"),
            F.sum(delay).alias("somma_ritardi"),
            F.sum("somma_disagio").alias("somma_disagio"),
            F.max("ritardo_medio").alias("peak_delay"),
            F.max(valid_rain()).alias("peak_rain"),
        )
        .drop("session")
    )
