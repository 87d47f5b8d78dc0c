"""Table maintenance jobs. Each job rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge import schemas
from railgauge.operators import journeys, lookups, posts, rain_feed, sketches
from railgauge.operators.changes import find_changed_rows
from railgauge.session import materialize
from railgauge.sources.hours import HourSet
from railgauge.sources.table import TARGET_FILE_BYTES, TableLayout
from railgauge.sources.warehouse import LOADED_TABLES, POSTS, READINGS, Warehouse

COMPACT_OBSERVATIONS = TableLayout(
    "compact_observations",
    schemas.build_schema(schemas.OBSERVATIONS, copies=schemas.LONG),
    time="data_rilevazione",
    order=("data_rilevazione", "numero"),
)
TRAIN_STATES = TableLayout(
    "train_states",
    schemas.build_schema(
        numero=schemas.LONG,
        id_origine=schemas.STRING,
        stored_at=schemas.TIMESTAMP,
        old_ritardo=schemas.INT,
        ritardo=schemas.INT,
        refreshed_at=schemas.TIMESTAMP,
        response_id=schemas.LONG,
    ),
    time="stored_at",
    grain="month",
    key=("numero", "id_origine"),
)
TRAIN_SKETCHES = TableLayout(
    "daily_train_sketches",
    schemas.build_schema(
        data=schemas.DATE, observations=schemas.LONG, trains=schemas.BINARY
    ),
    time="data",
    grain="month",
    key=("data",),
)


def compact_observations(observations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write complete days, deduplicated to one row per train and poll, and return the full table.

    The output goes to a separate table, so the append-only observations are never modified.
    """
    table = warehouse.table(COMPACT_OBSERVATIONS)
    table.replace_periods(journeys.compact_observations(observations))
    return table.read()


def store_train_sketches(observations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert daily sketches for complete days of observations and return the full table."""
    table = warehouse.table(TRAIN_SKETCHES)
    table.upsert(sketches.build_daily_train_sketches(observations))
    return table.read()


def merge_late_readings(
    feed: DataFrame, sensors: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert downloaded readings regardless of the watermark and return the changed rows."""
    table = warehouse.table(READINGS)
    table.recover()
    incoming = rain_feed.conform_readings(rain_feed.timed_rain(feed, sensors))
    latest = materialize(rain_feed.latest_offers(incoming))
    existing = table.read(HourSet.of(latest, "data_ora"))
    changes = materialize(rain_feed.reading_changes(latest, existing))
    table.upsert(changes)
    return changes


def reflag_complaints(warehouse: Warehouse) -> DataFrame:
    """Recompute all complaint flags with word-prefix matching and return the changed posts."""
    table = warehouse.table(POSTS)
    table.recover()
    changes = materialize(posts.find_complaint_flag_mismatches(table.read()))
    table.update(
        HourSet.of(changes, "created_at"), disagio=posts.strict_complaint_flag()
    )
    return changes


def refresh_train_states(
    observations: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge observations and detail responses into the table of current delays, and return it.

    After the first run, only new observations need to be passed. Stale or replayed input never
    overwrites newer state.
    """
    table = warehouse.table(TRAIN_STATES)
    table.recover()
    existing = table.read()
    merged = lookups.merge_train_states(
        existing.unionByName(lookups.build_train_states(observations))
    )
    refreshed = lookups.refresh_delays(merged, responses)
    changes = materialize(find_changed_rows(refreshed, existing, TRAIN_STATES.key))
    table.upsert(
        changes, retired=changes.filter(F.col("old").isNotNull()).select("old.*")
    )
    return table.read().drop("response_id")


def merge_small_files(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files in the closed daily partitions of every ingested table."""
    for layout in LOADED_TABLES:
        warehouse.table(layout).merge_files(target_bytes)
