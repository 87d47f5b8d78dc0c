"""Queries that run a streaming job over the archive to completion and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators.boards import regional_stations
from railgauge.sources import warehouse as layouts
from railgauge.sources.archive import (
    OBSERVATIONS,
    POSTS,
    READINGS,
    RESPONSES,
    STATUS_LINES,
    Archive,
)
from railgauge.sources.csv_files import stream_sensor_csv, write_sensor_csv
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming import alerts, gauges, hourly, loads, service


def stream_train_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations appended by the streaming train load."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stations = regional_stations(archive.stations, archive.polling_list)
    loads.ingest_trains(
        archive.stream(RESPONSES), stations, warehouse
    ).awaitTermination()
    return warehouse.table(layouts.OBSERVATIONS).read()


def stream_rain_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay downloads as CSV files and return the readings appended by the streaming rain load."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark, archive)
    downloads_dir = warehouse.path("downloads")
    write_sensor_csv(archive.sensor_feed, downloads_dir)
    feed = stream_sensor_csv(spark, downloads_dir)
    loads.ingest_rain(feed, archive.sensors, warehouse).awaitTermination()
    return warehouse.table(layouts.READINGS).read_appended()


def stream_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly delay metrics, updated incrementally as observations arrive."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    hourly.track_hourly_delay(
        archive.stream(OBSERVATIONS), warehouse
    ).awaitTermination()
    return warehouse.table(hourly.LIVE_HOURLY_DELAY).read()


def stream_hourly_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated posts and complaints per hour directly from the raw status stream."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    hourly.track_hourly_complaints(
        archive.stream(STATUS_LINES), warehouse
    ).awaitTermination()
    return warehouse.table(hourly.LIVE_HOURLY_COMPLAINTS).read()


def stream_integrated_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table, updated incrementally from its three source streams."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    streams = [archive.stream(table) for table in (OBSERVATIONS, POSTS, READINGS)]
    hourly.track_integrated_hourly(
        *streams, archive.sensors, warehouse
    ).awaitTermination()
    return warehouse.table(hourly.LIVE_HOURLY).read()


def stream_late_train_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per train and day when its delay reaches ten minutes."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    alerts.alert_late_trains(archive.stream(OBSERVATIONS), warehouse).awaitTermination()
    return warehouse.table(alerts.LATE_TRAIN_ALERTS).read()


def stream_complaint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour windows, sliding every ten minutes, with more than four complaints."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    alerts.track_complaint_bursts(archive.stream(POSTS), warehouse).awaitTermination()
    return warehouse.table(alerts.COMPLAINT_BURSTS).read()


def stream_complaints_about_late_trains(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join complaints to the observations confirming that the mentioned train was late."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    posts = archive.stream(POSTS)
    observations = archive.stream(OBSERVATIONS)
    alerts.confirm_complaints(posts, observations, warehouse).awaitTermination()
    return warehouse.table(alerts.CONFIRMED_COMPLAINTS).read()


def stream_rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's rain spells, updated incrementally as readings arrive."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gauges.track_rain_spells(
        archive.stream(READINGS), archive.sensors, warehouse
    ).awaitTermination()
    return warehouse.table(gauges.RAIN_SPELLS).read()


def stream_inactive_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect registered gauges that have stopped reporting."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    readings = archive.stream(READINGS)
    gauges.monitor_silent_sensors(
        readings, archive.sensors, warehouse
    ).awaitTermination()
    return gauges.read_silent_sensors(warehouse)


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track blocked and failed API calls per hour and endpoint as responses arrive."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    service.watch_service_health(
        archive.stream(RESPONSES), warehouse
    ).awaitTermination()
    return warehouse.table(service.SERVICE_HEALTH).read()
