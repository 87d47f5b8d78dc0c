"""Publish the hourly table as a CSV export and as an incrementally refreshed warehouse table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from railgauge.functions.clock import TRAIN_CLOCK_OFFSET_HOURS, shift_hours
from railgauge.operators.changes import find_changed_rows
from railgauge.operators.integration import integrated_hourly
from railgauge.session import materialize
from railgauge.sources.archive import Archive
from railgauge.sources.csv_files import read_integrated_csv, write_integrated_csv
from railgauge.sources.hours import HourSet
from railgauge.sources.warehouse import HOURLY, OBSERVATIONS, POSTS, READINGS, Warehouse


class FactTables(NamedTuple):
    """The three fact tables that the hourly table is built from."""

    observations: DataFrame
    posts: DataFrame
    readings: DataFrame

    @classmethod
    def in_archive(cls, archive: Archive) -> FactTables:
        """Read the historical fact tables from an archive."""
        return cls(archive.observations, archive.posts, archive.readings)

    @classmethod
    def in_warehouse(
        cls, warehouse: Warehouse, hours: HourSet | None = None
    ) -> FactTables:
        """Read the fact tables from a warehouse, optionally only for the given output hours."""
        train_hours = (
            None if hours is None else hours.shifted(-TRAIN_CLOCK_OFFSET_HOURS)
        )
        return cls(
            warehouse.table(OBSERVATIONS).read(train_hours),
            warehouse.table(POSTS).read(hours),
            warehouse.table(READINGS).read(hours),
        )

    def union(self, other: FactTables) -> FactTables:
        """Union each table with its counterpart in ``other``, by column name."""
        return FactTables(*map(DataFrame.unionByName, self, other))

    def times(self) -> DataFrame:
        """Return each row's event time as ``data_ora``, aligned to the hourly table's clock."""
        return (
            self.readings.select("data_ora")
            .union(self.posts.select("created_at"))
            .union(self.observations.select(shift_hours("data_rilevazione")))
        )

    def within(self, hours: HourSet) -> FactTables:
        """Filter to the rows that contribute to the given hours of the hourly table."""
        return FactTables(
            self.observations.filter(
                hours.shifted(-TRAIN_CLOCK_OFFSET_HOURS).contain("data_rilevazione")
            ),
            self.posts.filter(hours.contain("created_at")),
            self.readings.filter(hours.contain("data_ora")),
        )


def export_hourly(hourly: DataFrame, output_dir: str, index: bool = False) -> DataFrame:
    """Overwrite the CSV export and return it as read back from storage."""
    write_integrated_csv(hourly, output_dir, index)
    return read_integrated_csv(hourly.sparkSession, output_dir)


def rebuild_hourly(facts: FactTables, sensors: DataFrame, warehouse: Warehouse) -> None:
    """Recompute all hours and upsert them into the hourly table."""
    warehouse.table(HOURLY).upsert(integrated_hourly(*facts, sensors))


def refresh_hourly(
    facts: FactTables, sensors: DataFrame, warehouse: Warehouse, hours: HourSet
) -> DataFrame:
    """Recompute the given hours, upsert the changed rows, and return them with their change type.

    Each hour is recomputed from all of its ``facts`` rather than incremented, so this is idempotent.
    """
    table = warehouse.table(HOURLY)
    table.recover()
    recomputed = integrated_hourly(*facts.within(hours), sensors)
    changes = materialize(
        find_changed_rows(recomputed, table.read(hours), HOURLY.key).drop("old")
    )
    table.upsert(changes)
    return changes
