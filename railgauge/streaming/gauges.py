"""Streaming jobs that monitor the rain gauges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge import schemas
from railgauge.operators.gauges import (
    SPELL_GAP,
    get_last_reading_times,
    find_rain_spells,
    find_inactive_sensors,
    filter_wet_readings,
)
from railgauge.operators.joins import skew_join_summary
from railgauge.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from railgauge.session import cached, materialize
from railgauge.sources.table import TableLayout, Table
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.runner import start_stream

RAIN_SPELLS = TableLayout(
    "rain_spells",
    build_schema(
        id_sensore=LONG,
        spell_start=TIMESTAMP,
        spell_end=TIMESTAMP,
        readings=LONG,
        total_mm=DOUBLE,
        peak_mm=DOUBLE,
    ),
    time="spell_end",
    key=("id_sensore", "spell_start"),
)

_WET_READINGS_STATE = TableLayout(
    "_state/rain_spells", schemas.READINGS, time="data_ora"
)

_SILENT_SENSORS_DIR = "silent_sensors"
_SILENT_SENSORS_SCHEMA = build_schema(
    id_sensore=LONG, provincia=STRING, last_reading=TIMESTAMP, silent_seconds=LONG
)


def track_rain_spells(
    readings: DataFrame,
    sensors: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `RAIN_SPELLS`, including open spells. Late readings may extend or merge spells."""
    state_table = warehouse.table(_WET_READINGS_STATE)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        refresh_rain_spells(
            state_table.append(filter_wet_readings(batch_df, sensors), load_id),
            state_table,
            sensors,
            warehouse,
        )

    positive_readings = readings.filter(F.col("valore") > 0)
    return start_stream(
        "rain_spells", positive_readings, process_batch, warehouse, every
    )


def monitor_silent_sensors(
    readings: DataFrame,
    sensors: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the list of inactive sensors returned by `read_silent_sensors`.

    The state is one timestamp per sensor, so it is kept in Spark's state store. Each batch advances
    the reference time for all sensors, and the list is overwritten from that state.
    """

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        with cached(batch_df):
            inactive_sensors = find_inactive_sensors(batch_df, sensors).hint(
                "rebalance"
            )
            inactive_sensors.write.mode("overwrite").parquet(
                warehouse.path(_SILENT_SENSORS_DIR)
            )

    last_reading_times = get_last_reading_times(readings)
    return start_stream(
        "silent_sensors",
        last_reading_times,
        process_batch,
        warehouse,
        every,
        "complete",
    )


def read_silent_sensors(warehouse: Warehouse) -> DataFrame:
    """Read the sensors that were inactive as of the last `monitor_silent_sensors` batch."""
    return warehouse.spark.read.schema(_SILENT_SENSORS_SCHEMA).parquet(
        warehouse.path(_SILENT_SENSORS_DIR)
    )


def refresh_rain_spells(
    changed_readings: DataFrame,
    readings: Table,
    sensors: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Recompute and upsert the spells that new or revised readings may affect.

    Reads only the days of those readings, expanding to adjacent days while a spell extends to them.
    """
    affected_ranges = materialize(
        changed_readings.groupBy("id_sensore", F.to_date("data_ora"))
        .agg(
            F.min("data_ora").alias("spell_start"), F.max("data_ora").alias("spell_end")
        )
        .transform(_get_spell_time_ranges)
    )
    scanned_days = set()
    required_days = _collect_covered_dates(affected_ranges)
    while required_days - scanned_days:
        scanned_days |= required_days
        all_spells = find_rain_spells(
            filter_wet_readings(readings.read_periods(scanned_days), sensors)
        )
        updated_spells = materialize(
            _filter_overlapping_spells(all_spells, affected_ranges)
        )
        required_days = _collect_covered_dates(_get_spell_time_ranges(updated_spells))
    if scanned_days:
        spells_table = warehouse.table(RAIN_SPELLS)
        spells_table.recover()
        stale_spells = _filter_overlapping_spells(
            spells_table.read_periods(scanned_days),
            affected_ranges.union(_get_spell_time_ranges(updated_spells)),
        )
        spells_table.upsert(updated_spells, retired=stale_spells)


def _get_spell_time_ranges(spells: DataFrame) -> DataFrame:
    """Return the time range within which a wet reading would belong to each spell."""
    since = F.col("spell_start") - SPELL_GAP
    until = F.col("spell_end") + SPELL_GAP
    return spells.select("id_sensore", since, until).toDF("gauge", "since", "until")


def _filter_overlapping_spells(spells: DataFrame, time_ranges: DataFrame) -> DataFrame:
    overlaps = (F.col("spell_end") >= F.col("since")) & (
        F.col("spell_start") <= F.col("until")
    )
    same_gauge = F.col("id_sensore") == F.col("gauge")
    return skew_join_summary(spells, time_ranges, same_gauge & overlaps, "left_semi")


def _collect_covered_dates(time_ranges: DataFrame) -> set[date]:
    days = F.explode(F.sequence(F.to_date("since"), F.to_date("until")))
    return {day for (day,) in time_ranges.select(days).distinct().collect()}
