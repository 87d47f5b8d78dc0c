"""End-to-end pipeline: load posts, trains and rain, then export the hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railgauge.jobs.hourly import FactTables, export_hourly
from railgauge.jobs.loads import load_rain, load_trains
from railgauge.operators.boards import regional_stations
from railgauge.operators.integration import integrated_hourly
from railgauge.sources.archive import STATUS_LINES, Archive
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.loads import ingest_posts


def load_all(
    reference_data: Archive,
    status_lines: DataFrame,
    responses: DataFrame,
    sensor_feed: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Ingest all available status lines from the stream, then load new polls and weather downloads.

    Returns the appended observations.
    """
    stations = regional_stations(reference_data.stations, reference_data.polling_list)
    ingest_posts(status_lines, warehouse).awaitTermination()
    observations = load_trains(responses, stations, warehouse)
    load_rain(sensor_feed, reference_data.sensors, warehouse)
    return observations


def load_all_and_export(
    source: Archive, warehouse: Warehouse, export_dir: str
) -> DataFrame:
    """Load new data from ``source``, then rebuild and export the hourly table.

    Each load is idempotent, so an interrupted run can simply be restarted. The previous export is
    replaced only if all three loads succeed.
    """
    load_all(
        source,
        source.stream(STATUS_LINES),
        source.responses,
        source.sensor_feed,
        warehouse,
    )
    hourly_df = integrated_hourly(*FactTables.in_warehouse(warehouse), source.sensors)
    return export_hourly(hourly_df, export_dir)
