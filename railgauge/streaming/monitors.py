"""Live derived tables that stay consistent when warehouse tables are corrected.

A correction rewrites a partition, which makes the stream redeliver all of its rows. These monitors
therefore never accumulate streamed rows. They only use them to identify which hours to recompute
from the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.functions.clock import TRAIN_CLOCK_OFFSET_HOURS, shift_hours
from railgauge.operators.delays import compute_hourly_delay
from railgauge.operators.mentions import (
    extract_train_mentions,
    find_observations_near_mentions,
)
from railgauge.operators.posts import is_complaint
from railgauge.operators.punctuality import LATE_MEAN_THRESHOLD
from railgauge.sources.hours import HourSet
from railgauge.sources.warehouse import OBSERVATIONS, POSTS, READINGS, Warehouse
from railgauge.streaming import alerts, gauges, hourly
from railgauge.streaming.runner import start_stream


def follow_hourly_delay(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `hourly.LIVE_HOURLY_DELAY` in sync with the stored observations."""

    def refresh_hours(hours: HourSet) -> None:
        delays = compute_hourly_delay(
            warehouse.table(OBSERVATIONS).read(hours), TRAIN_CLOCK_OFFSET_HOURS
        )
        warehouse.table(hourly.LIVE_HOURLY_DELAY).upsert(delays)

    event_times = warehouse.stream(OBSERVATIONS).select("data_rilevazione")
    return _start_refresh_stream(
        "hourly_delay", event_times, refresh_hours, warehouse, every
    )


def follow_late_trains(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Raise late-train alerts from the stored observations. Redelivered rows have no effect."""
    return alerts.alert_late_trains(warehouse.stream(OBSERVATIONS), warehouse, every)


def follow_complaint_bursts(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `alerts.COMPLAINT_BURSTS` in sync with the stored posts."""

    def refresh_hours(hours: HourSet) -> None:
        alerts.refresh_complaint_bursts(hours, warehouse.table(POSTS), warehouse)

    event_times = warehouse.stream(POSTS).select("created_at")
    return _start_refresh_stream(
        "complaint_bursts", event_times, refresh_hours, warehouse, every
    )


def follow_confirmed_complaints(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `alerts.CONFIRMED_COMPLAINTS` in sync with the stored posts and observations."""

    def refresh_hours(hours: HourSet) -> None:
        post_hours = hours.shifted(-1, 0, 1)
        train_hours = post_hours.shifted(-1, 0, 1).shifted(-TRAIN_CLOCK_OFFSET_HOURS)
        mentions = extract_train_mentions(
            warehouse.table(POSTS).read(post_hours).filter(is_complaint())
        )
        late_trains = (
            warehouse.table(OBSERVATIONS)
            .read(train_hours)
            .filter(F.col("ritardo") >= LATE_MEAN_THRESHOLD)
        )
        matches = find_observations_near_mentions(mentions, late_trains)
        warehouse.table(alerts.CONFIRMED_COMPLAINTS).replace_hours(post_hours, matches)

    observation_times = warehouse.stream(OBSERVATIONS).select(
        shift_hours("data_rilevazione")
    )
    event_times = warehouse.stream(POSTS).select("created_at").union(observation_times)
    return _start_refresh_stream(
        "confirmed_complaints", event_times, refresh_hours, warehouse, every
    )


def follow_rain_spells(
    sensors: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `gauges.RAIN_SPELLS` in sync with the stored readings.

    Dry readings also trigger a refresh, since a revision may have changed them from wet to dry.
    """

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        gauges.refresh_rain_spells(
            batch_df, warehouse.table(READINGS), sensors, warehouse
        )

    readings = warehouse.stream(READINGS).select("id_sensore", "data_ora")
    return start_stream("follow_rain_spells", readings, process_batch, warehouse, every)


def follow_silent_sensors(
    sensors: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the inactive sensor list. Corrections never change a sensor's last reading time."""
    return gauges.monitor_silent_sensors(
        warehouse.stream(READINGS), sensors, warehouse, every
    )


def _start_refresh_stream(
    name: str,
    event_times: DataFrame,
    refresh_hours: Callable[[HourSet], None],
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        refresh_hours(HourSet.of(batch_df, "at"))

    return start_stream(
        f"follow_{name}", event_times.toDF("at"), process_batch, warehouse, every
    )
