"""Rainfall aggregations by sensor, province and region.

The published hourly table sums the raw readings, including duplicates and fault values. All other
metrics use *valid* readings: non-negative values from registered sensors, deduplicated by sensor
and timestamp, keeping the maximum value.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.clock import hour_bucket
from railgauge.functions.rounding import round_half_away, rounded_mean
from railgauge.operators.joins import skew_join_summary
from railgauge.partitioning import repartition_for_grouping
from railgauge.session import materialize

RainGrain = Literal["hour", "reading"]


def join_sensor_province(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Keep rows from registered sensors and add each sensor's province."""
    return readings.join(
        sensors.select(F.col("id").alias("id_sensore"), "provincia"), "id_sensore"
    )


def compute_sensor_rainfall(
    readings: DataFrame, sensors: DataFrame, grain: RainGrain = "hour"
) -> DataFrame:
    """Compute the exact sum of each sensor's raw values per hour, or per timestamp in the hour."""
    if grain not in ("hour", "reading"):
        raise ValueError(f"grain must be 'hour' or 'reading', not {grain!r}")
    group_cols = ["id_sensore", "hour"]
    df = readings.select("id_sensore", "data_ora", "valore")
    df = repartition_for_grouping(
        df.withColumn("hour", hour_bucket("data_ora")), *group_cols
    )
    if grain == "reading":
        group_cols = [*group_cols, "data_ora"]
    totals = df.groupBy(group_cols).agg(F.sum("valore").alias("mm_pioggia"))
    return join_sensor_province(totals, sensors).select(
        F.col("hour").alias("data_ora"), "id_sensore", "provincia", "mm_pioggia"
    )


def hourly_rainfall(sensor_rainfall: DataFrame) -> DataFrame:
    """Compute the unweighted regional mean of `compute_sensor_rainfall` by hour, to one decimal."""
    return sensor_rainfall.groupBy("data_ora").agg(
        rounded_mean("mm_pioggia", 1).alias("mm_pioggia")
    )


def hourly_rain(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return `hourly_rainfall` at both grains, with the count of sensors with a value."""
    return (
        compute_sensor_rainfall(readings, sensors, "reading")
        .groupBy("data_ora", "id_sensore")
        .agg(F.sum("mm_pioggia").alias("total"), F.count("mm_pioggia").alias("times"))
        .groupBy("data_ora")
        .agg(
            rounded_mean("total", 1).alias("mm_pioggia"),
            round_half_away(F.sum("total"), F.sum("times"), 1).alias("mm_per_reading"),
            F.count("total").alias("num_sensors"),
        )
    )


def compute_valid_hourly_totals(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Sum valid readings into ``total`` per sensor and hour (``data_ora``), adding the province."""
    return _compute_valid_totals(readings, sensors, hour_bucket("data_ora"), "data_ora")


def compute_valid_daily_totals(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Sum valid readings into ``total`` per sensor and date (``data``), adding the province."""
    return _compute_valid_totals(readings, sensors, F.to_date("data_ora"), "data")


def mean_rain_total() -> Column:
    """Return an aggregate expression for the unrounded mean of sensor totals, summed exactly."""
    return F.sum("total").cast("double") / F.count("total")


def compute_weighted_hourly_rain(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Average the hourly province means, weighting provinces equally regardless of sensor count."""
    return (
        compute_valid_hourly_totals(
            readings, sensors.filter(F.col("provincia").isNotNull())
        )
        .groupBy("data_ora", "provincia")
        .agg(
            mean_rain_total().alias("province_mean"), F.count("*").alias("num_sensors")
        )
        .groupBy("data_ora")
        .agg(
            F.avg("province_mean").alias("mm_pioggia"),
            F.count("*").alias("num_provinces"),
            F.sum("num_sensors").alias("num_sensors"),
        )
    )


def compute_province_daily_rain(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute each province's daily mean, maximum and wettest sensor (lowest ID on ties)."""
    wettest = F.min(F.struct((-F.col("total")).alias("dryness"), "id_sensore"))
    return (
        compute_valid_daily_totals(
            readings, sensors.filter(F.col("provincia").isNotNull())
        )
        .groupBy("data", "provincia")
        .agg(
            F.count("*").alias("num_sensors"),
            mean_rain_total().alias("mean_mm"),
            F.max("total").cast("double").alias("max_mm"),
            wettest["id_sensore"].alias("wettest_sensor"),
        )
    )


def fill_missing_rain(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Impute missing hourly rainfall with the province mean, falling back to the regional mean.

    The result covers every sensor in every hour that has a valid reading. Only the missing rows
    are generated, from arrays of hours whose size is bounded by the date range.
    """
    measured = materialize(compute_valid_hourly_totals(readings, sensors))
    province_totals = materialize(
        measured.groupBy("data_ora", "provincia").agg(
            F.sum("total").alias("total"), F.count("*").alias("gauges")
        )
    )
    mean_rain = F.sum("total").cast("double") / F.sum("gauges")
    province_means = province_totals.groupBy("data_ora", "provincia").agg(
        mean_rain.alias("province_mean")
    )
    region_means = province_totals.groupBy("data_ora").agg(
        mean_rain.alias("region_mean")
    )

    all_hours = province_totals.agg(F.collect_set("data_ora")).scalar()
    sensor_hours = measured.groupBy("id_sensore").agg(
        F.collect_list("data_ora").alias("own_hours")
    )
    missing_hours = F.coalesce(F.array_except("all_hours", "own_hours"), "all_hours")
    missing = (
        sensors.select(F.col("id").alias("id_sensore"), "provincia")
        .join(sensor_hours, "id_sensore", "left")
        .withColumn("all_hours", all_hours)
        .select("id_sensore", "provincia", F.explode(missing_hours).alias("data_ora"))
    )
    missing = skew_join_summary(
        missing, province_means, ["data_ora", "provincia"], "left"
    )
    imputed = skew_join_summary(missing, region_means, "data_ora").select(
        "id_sensore",
        "data_ora",
        F.coalesce("province_mean", "region_mean").alias("mm_pioggia"),
        F.when(F.col("province_mean").isNull(), "region")
        .otherwise("province")
        .alias("basis"),
    )
    return imputed.union(
        measured.select(
            "id_sensore", "data_ora", F.col("total").cast("double"), F.lit("measured")
        )
    )


def _compute_valid_totals(
    readings: DataFrame, sensors: DataFrame, period: Column, period_alias: str
) -> DataFrame:
    # Most values are 0, and duplicate zeros do not affect the sum. Only positive readings keep
    # their timestamp for deduplication, so each period's zeros are combined before the shuffle.
    dedup_time = F.when(F.col("valore") > 0, F.col("data_ora")).alias("wet_at")
    totals = (
        readings.filter(F.col("valore") >= 0)
        .groupBy("id_sensore", period.alias("period"), dedup_time)
        .agg(F.max("valore").alias("valore"))
        .groupBy("id_sensore", F.col("period").alias(period_alias))
        .agg(F.sum("valore").alias("total"))
    )
    return join_sensor_province(totals, sensors)
