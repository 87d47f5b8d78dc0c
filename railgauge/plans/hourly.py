"""The integrated hourly table of delays, complaints and rainfall, and reports derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.functions.clock import TRAIN_CLOCK_OFFSET_HOURS
from railgauge.jobs.hourly import FactTables, export_hourly
from railgauge.operators import associations, integration, series
from railgauge.operators.delays import compute_hourly_delay
from railgauge.operators.posts import compute_hourly_complaints
from railgauge.session import new_scratch_path
from railgauge.sources.archive import Archive


def integrated_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delays, complaints and rainfall for each hour with trains, without writing output."""
    archive = Archive(spark, data_dir)
    return integration.integrated_hourly(
        *FactTables.in_archive(archive), archive.sensors
    )


def integrate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly table as CSV and read it back."""
    return export_hourly(
        integrated_hourly(spark, data_dir), new_scratch_path(spark, "export")
    )


def build_hourly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the CSV export into data points for the six line charts."""
    return series.unpivot_hourly_measures(integrate_hourly(spark, data_dir))


def complaint_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay for hours with more than four complaints."""
    archive = Archive(spark, data_dir)
    delays = compute_hourly_delay(archive.observations, TRAIN_CLOCK_OFFSET_HOURS)
    return series.find_complaint_peaks(
        integration.join_posts(delays, compute_hourly_complaints(archive.posts))
    )


def observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours covered by each source for each day in the hourly table."""
    return series.compute_daily_coverage(integrated_hourly(spark, data_dir))


def rolling_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth delays, complaints and rainfall over a trailing 24-hour window."""
    return series.compute_rolling_hourly_trends(integrated_hourly(spark, data_dir))


def delay_by_rain_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays and complaints by rain class and hour of day."""
    return series.compute_delay_by_rain_class(integrated_hourly(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of unusually high hourly delay, with their complaints and rainfall."""
    return series.find_disruption_episodes(integrated_hourly(spark, data_dir))


def compute_delay_complaint_rain_correlation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute correlations between hourly delays, complaints and rainfall."""
    return associations.compute_correlations(integrated_hourly(spark, data_dir))


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate complaints with earlier delays, and delays with earlier rain, by lag in hours."""
    return associations.compute_lagged_correlation(integrated_hourly(spark, data_dir))


def complaints_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hourly complaints on total delay, traffic and rainfall."""
    return associations.fit_complaints_regression(integrated_hourly(spark, data_dir))


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late trains, complaints and rainfall per day."""
    archive = Archive(spark, data_dir)
    return integration.build_daily_overview(
        *FactTables.in_archive(archive), archive.sensors
    )
