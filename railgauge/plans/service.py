"""Queries over the raw responses from the rail service API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators import (
    board_reports,
    boards,
    lookups,
    network,
    responses,
    segments,
)
from railgauge.sources.archive import Archive


def board_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all board responses into one typed row per listed train."""
    return boards.board_sightings(Archive(spark, data_dir).responses)


def train_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine train fields from each parseable detail response."""
    return responses.extract_train_details(Archive(spark, data_dir).responses)


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls per poll and endpoint by outcome: ok, not found, blocked or failed."""
    return responses.count_response_outcomes(Archive(spark, data_dir).responses)


def resolve_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested trains, filling missing origins from the train number searches."""
    archive = Archive(spark, data_dir)
    return lookups.resolve_origins(archive.requests, archive.responses)


def lookup_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested train's details, retrying once with the origin found by search."""
    archive = Archive(spark, data_dir)
    return lookups.lookup_trains(archive.requests, archive.responses)


def enrich_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich departure board entries with train details."""
    return lookups.enrich_departures(Archive(spark, data_dir).responses)


def enrich_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich arrival board entries with train details."""
    return lookups.enrich_arrivals(Archive(spark, data_dir).responses)


def board_detail_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure discrepancies between each station's boards and the train details."""
    return lookups.compute_board_detail_mismatch(Archive(spark, data_dir).responses)


def regional_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations whose boards are polled."""
    archive = Archive(spark, data_dir)
    return boards.regional_stations(archive.stations, archive.polling_list)


def station_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw board responses for the polled stations."""
    stations = regional_stations(spark, data_dir)
    return boards.filter_station_boards(stations, Archive(spark, data_dir).responses)


def station_board_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often both boards were fetched successfully for each polled station."""
    stations = regional_stations(spark, data_dir)
    return board_reports.compute_station_board_coverage(
        stations, Archive(spark, data_dir).responses
    )


def operator_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the operator's trains that the train load drops because their number is shared."""
    sightings = boards.board_sightings(station_boards(spark, data_dir))
    return board_reports.find_dropped_operator_trains(sightings)


def station_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly delay of the operator's trains at each station."""
    stations = Archive(spark, data_dir).stations
    return board_reports.compute_station_hourly_delay(
        board_sightings(spark, data_dir), stations
    )


def operator_category_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by operator and train category, with subtotals and a grand total."""
    return board_reports.compute_operator_category_delay(
        board_sightings(spark, data_dir)
    )


def route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the departure delay and last known delay per route."""
    return network.compute_route_delays(train_details(spark, data_dir))


def segment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay that trains accumulate between each pair of consecutive stops."""
    return segments.compute_segment_delays(board_sightings(spark, data_dir))


def station_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station graph's connected components, within which a disruption can spread."""
    return network.find_station_components(
        network.get_distinct_routes(train_details(spark, data_dir))
    )


def hub_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of route hops from the main hub to each station."""
    return network.compute_hub_distance(
        network.get_distinct_routes(train_details(spark, data_dir))
    )
