"""Reports on the stored rain readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.functions.columns import cast_columns
from railgauge.operators import gauges, rain
from railgauge.sources.archive import Archive


def compute_sensor_hourly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly rainfall per gauge. The ID is a string so chart tools treat it as a label."""
    archive = Archive(spark, data_dir)
    sensor_rainfall = rain.compute_sensor_rainfall(archive.readings, archive.sensors)
    return cast_columns(
        sensor_rainfall, {"id_sensore": "string", "mm_pioggia": "double"}
    )


def hourly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional hourly rainfall as both the mean gauge total and the mean reading."""
    archive = Archive(spark, data_dir)
    return rain.hourly_rain(archive.readings, archive.sensors)


def weighted_hourly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional hourly rainfall, weighting each province equally."""
    archive = Archive(spark, data_dir)
    return rain.compute_weighted_hourly_rain(archive.readings, archive.sensors)


def province_daily_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's daily rainfall and the gauge with the highest total."""
    archive = Archive(spark, data_dir)
    return rain.compute_province_daily_rain(archive.readings, archive.sensors)


def fill_missing_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rainfall per gauge, imputing missing values from its province or the region."""
    archive = Archive(spark, data_dir)
    return rain.fill_missing_rain(archive.readings, archive.sensors)


def sensor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, duplicate readings and fault values per gauge."""
    archive = Archive(spark, data_dir)
    return gauges.sensor_quality(archive.readings, archive.sensors)


def peak_rain_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's peak rainfall over rolling 1-, 6- and 24-hour windows."""
    archive = Archive(spark, data_dir)
    return gauges.compute_peak_rain_accumulation(archive.readings, archive.sensors)


def gauge_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each gauge's bias relative to the other gauges in its province."""
    archive = Archive(spark, data_dir)
    return gauges.cross_check_gauges(archive.readings, archive.sensors)
