"""Exports for external tools. Each query writes a table in the target format and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge import schemas
from railgauge.jobs.hourly import export_hourly
from railgauge.plans.hourly import integrated_hourly
from railgauge.plans.posts import hourly_complaints
from railgauge.session import new_scratch_path
from railgauge.sources import csv_files, documents, external
from railgauge.sources.archive import Archive


def export_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append observations to a plain Parquet table partitioned by day."""
    output_dir = new_scratch_path(spark, "observations")
    external.append_table(
        Archive(spark, data_dir).observations, output_dir, "data_rilevazione"
    )
    return external.read_table(spark, output_dir, schemas.OBSERVATIONS)


def export_post_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export posts as JSON documents."""
    output_dir = new_scratch_path(spark, "documents")
    documents.write_posts(Archive(spark, data_dir).posts, output_dir)
    return documents.read_posts(spark, output_dir)


def export_complaint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hourly complaints as JSON documents keyed by year, month, day and hour."""
    output_dir = new_scratch_path(spark, "documents")
    documents.write_hour_documents(hourly_complaints(spark, data_dir), output_dir)
    return documents.read_hour_documents(spark, output_dir, schemas.HOURLY_COMPLAINTS)


def export_sensor_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived weather feed in its original CSV download format."""
    output_dir = new_scratch_path(spark, "downloads")
    csv_files.write_sensor_csv(Archive(spark, data_dir).sensor_feed, output_dir)
    return csv_files.read_sensor_csv(spark, output_dir)


def export_indexed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly table as CSV with a leading pandas-style index column."""
    hourly = integrated_hourly(spark, data_dir)
    return export_hourly(hourly, new_scratch_path(spark, "export"), index=True)
