"""Intermediate load and report steps, exposed individually to trace rows through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import (
    boards,
    delays,
    integration,
    posts,
    punctuality,
    rain,
    rain_feed,
    responses,
    statuses,
)
from railgauge.plans.service import station_boards
from railgauge.plans.trains import train_daily_delay
from railgauge.sources.archive import Archive


def filter_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw statuses that mention the operator, with their source line IDs."""
    tracked = statuses.filter_tracked(_read_valid_statuses(spark, data_dir))
    return tracked.select("line_id", "received_at", "id_str", "text", "created_at")


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid status to a flagged post, whether or not it mentions the operator."""
    return statuses.project_posts(_read_valid_statuses(spark, data_dir))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw response with its outcome and whether its body is parseable."""
    return responses.classify_responses(Archive(spark, data_dir).responses).drop("body")


def unusable_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board responses rejected by the train load, with the rejection reason."""
    return boards.unusable_boards(station_boards(spark, data_dir))


def departure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the departure board entries for the polled stations."""
    return boards.parse_departures(station_boards(spark, data_dir))


def arrival_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the arrival board entries for the polled stations."""
    return boards.parse_arrivals(station_boards(spark, data_dir))


def distinct_board_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union departures and arrivals, then deduplicate each station's entries."""
    sightings = boards.union_boards(
        departure_rows(spark, data_dir), arrival_rows(spark, data_dir)
    )
    return boards.deduplicate_sightings(sightings)


def keep_operator_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sightings of trains listed only under the operator's code within a poll."""
    return boards.filter_operator_trains(
        boards.board_sightings(station_boards(spark, data_dir))
    )


def merge_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sightings into one origin and delay per poll and train, for all operators."""
    return boards.merge_sightings(
        boards.board_sightings(station_boards(spark, data_dir))
    )


def train_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the train load and return the observations it would append, sorted by train."""
    return boards.sort_trains(boards.train_snapshots(station_boards(spark, data_dir)))


def known_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the sensor feed to rain readings from registered gauges, leaving rows unchanged."""
    archive = Archive(spark, data_dir)
    rain_readings = rain_feed.filter_rain(archive.sensor_feed)
    return rain_feed.known_sensor_readings(rain_readings, archive.sensors)


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform downloaded rain data to the readings schema, before high-water mark filtering."""
    return rain_feed.conform_readings(_read_timestamped_rain(spark, data_dir))


def unreadable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloaded rain readings that the load rejects for unparseable timestamps."""
    return rain_feed.unreadable_readings(_read_timestamped_rain(spark, data_dir))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored reading timestamp, after which the next rain load starts."""
    return rain_feed.high_water_mark(Archive(spark, data_dir).readings)


def rain_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the rain load and return the readings it would append."""
    archive = Archive(spark, data_dir)
    return rain_feed.rain_increment(
        archive.sensor_feed, archive.sensors, archive.readings
    )


def readings_with_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored readings from registered gauges to their provinces."""
    archive = Archive(spark, data_dir)
    return rain.join_sensor_province(archive.readings, archive.sensors)


def hourly_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rainfall metrics for the hourly table."""
    archive = Archive(spark, data_dir)
    return rain.hourly_rainfall(
        rain.compute_sensor_rainfall(archive.readings, archive.sensors)
    )


def hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train metrics for the hourly table."""
    return delays.compute_hourly_delay(Archive(spark, data_dir).observations)


def join_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join post metrics onto hourly delays, leaving nulls for hours without posts."""
    complaints = posts.compute_hourly_complaints(Archive(spark, data_dir).posts)
    return integration.join_posts(hourly_delay(spark, data_dir), complaints)


def late_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train-days that the daily report counts as late."""
    return punctuality.filter_late_trains(train_daily_delay(spark, data_dir))


def daily_late_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late trains per day, omitting days with none."""
    return punctuality.count_daily_late_trains(train_daily_delay(spark, data_dir))


def daily_train_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct trains observed per day."""
    return punctuality.count_daily_trains(train_daily_delay(spark, data_dir))


def _read_valid_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return statuses.filter_valid_statuses(
        statuses.parse_statuses(Archive(spark, data_dir).status_lines)
    )


def _read_timestamped_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    return rain_feed.timed_rain(archive.sensor_feed, archive.sensors)
