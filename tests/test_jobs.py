"""Tests for the warehouse output of batch jobs, including reruns and interrupted runs."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railgauge import schemas
from railgauge.jobs import backup, maintenance
from railgauge.jobs.hourly import FactTables, rebuild_hourly, refresh_hourly
from railgauge.operators.boards import regional_stations
from railgauge.sources import archive
from railgauge.sources import warehouse as layouts
from railgauge.sources.archive import Archive
from railgauge.sources.files import StoragePath
from railgauge.sources.hours import HourSet
from railgauge.sources.table import Table
from railgauge.sources.warehouse import Warehouse
from tests.awkward import START, awkward_tables
from tests.support import assert_rows_equal, jan_time, run_reference_query, stopped_at


@pytest.fixture
def working_copy(spark, tmp_path, awkward):
    return Warehouse(spark, tmp_path / "warehouse", awkward)


def test_incremental_hourly_refresh_matches_full_rebuild(
    awkward, awkward_dir, warehouse
):
    facts = FactTables.in_archive(awkward)
    day = F.lit((START + timedelta(days=2)).date())
    new_row_filters = [
        F.to_date("data_rilevazione") == day,
        F.to_date("created_at") == day - 1,
        F.to_date("data_ora") == day + 3,
    ]
    old_facts = FactTables(
        *[df.filter(~is_new) for df, is_new in zip(facts, new_row_filters)]
    )
    new_facts = FactTables(
        *[df.filter(is_new) for df, is_new in zip(facts, new_row_filters)]
    )
    affected_hours = HourSet.of(new_facts.times(), "data_ora")

    rebuild_hourly(old_facts, awkward.sensors, warehouse)
    with stopped_at(Table, "_publish_rewrite"):
        refresh_hourly(facts, awkward.sensors, warehouse, affected_hours)
    assert_rows_equal(
        refresh_hourly(facts, awkward.sensors, warehouse, affected_hours), []
    )
    assert_rows_equal(
        warehouse.table(layouts.HOURLY).read(),
        run_reference_query("integrated_hourly", awkward_dir),
    )


def test_merge_late_readings_upserts_and_preserves_other_rows(
    awkward, awkward_dir, working_copy
):
    def run_merge():
        return maintenance.merge_late_readings(
            awkward.sensor_feed, awkward.sensors, working_copy
        )

    upserts_by_key = {
        row[:2]: row[:3]
        for row in run_reference_query("merge_late_readings", awkward_dir)
    }
    unchanged_rows = [
        row
        for row in awkward_tables()[archive.READINGS]
        if row[:2] not in upserts_by_key
    ]
    assert run_merge().count() == len(upserts_by_key)
    assert_rows_equal(run_merge(), [])
    assert_rows_equal(
        working_copy.table(layouts.READINGS).read(),
        [*unchanged_rows, *upserts_by_key.values()],
    )


def test_reflag_complaints_updates_all_duplicates_and_preserves_other_data(
    awkward_dir, working_copy
):
    flags_by_id = {
        row[0]: row[3] for row in run_reference_query("reflag_complaints", awkward_dir)
    }
    assert maintenance.reflag_complaints(working_copy).count() == len(flags_by_id)
    assert_rows_equal(maintenance.reflag_complaints(working_copy), [])
    assert_rows_equal(
        working_copy.table(layouts.POSTS).read(),
        [
            (*row[:5], flags_by_id.get(row[0], row[5]), row[6])
            for row in awkward_tables()[archive.POSTS]
        ],
    )


def test_refresh_train_states_ignores_stale_updates(frame, warehouse):
    def refresh(observed_delays, response_delays):
        observations = [
            (1, "S1", delay, jan_time(time)) for time, delay in observed_delays
        ]
        responses = [
            (
                n,
                "andamentoTreno",
                jan_time(time),
                None,
                1,
                "S1",
                200,
                f'{{"ritardo": {delay}}}',
            )
            for n, (time, delay) in enumerate(response_delays)
        ]
        states_df = maintenance.refresh_train_states(
            frame(schemas.OBSERVATIONS, observations),
            frame(schemas.RESPONSES, responses),
            warehouse,
        )
        return [tuple(row)[2:] for row in states_df.collect()]

    expected = [(jan_time("08 08:00"), 2, 7, jan_time("08 09:00"))]
    assert refresh([("08 08:00", 2)], [("08 09:00", 7)]) == expected
    assert refresh([("08 08:00", 2)], [("08 09:00", 7)]) == expected
    assert refresh([], [("08 08:30", 4)]) == expected
    assert refresh([("08 10:00", None)], [("08 09:00", 7)]) == [
        (jan_time("08 10:00"), None, None, None)
    ]


def test_refresh_train_states_keeps_latest_response_for_same_poll(frame, warehouse):
    def refresh(response_id, delay):
        response_fields = (
            "andamentoTreno",
            jan_time("08 09:00"),
            None,
            1,
            "S1",
            200,
            f'{{"ritardo": {delay}}}',
        )
        observations_df = frame(
            schemas.OBSERVATIONS, [(1, "S1", 2, jan_time("08 08:00"))]
        )
        responses_df = frame(schemas.RESPONSES, [(response_id, *response_fields)])
        return (
            maintenance.refresh_train_states(observations_df, responses_df, warehouse)
            .first()
            .ritardo
        )

    assert [refresh(1, 4), refresh(2, 7), refresh(1, 4), refresh(3, 1)] == [4, 7, 7, 1]


def test_interrupted_compaction_recovers_without_data_loss(
    awkward, awkward_dir, warehouse
):
    with stopped_at(StoragePath, "move_to", 3):
        maintenance.compact_observations(awkward.observations, warehouse)
    compacted_df = maintenance.compact_observations(awkward.observations, warehouse)
    assert_rows_equal(
        compacted_df, run_reference_query("compact_observations", awkward_dir)
    )


def test_backup_restores_all_rows_and_preserves_earlier_backups(
    spark, awkward, tmp_path
):
    backup_dir = str(tmp_path / "backups")
    backup_time = datetime(2024, 4, 4, 8, 5)
    tables = {
        name: awkward.read(name) for name in (archive.POSTS, archive.POLLING_LIST)
    }
    first_backup = backup.create_backup(spark, tables, backup_dir, backup_time)
    with pytest.raises(FileExistsError):
        backup.create_backup(spark, tables, backup_dir, backup_time)
    with stopped_at(StoragePath, "touch"):
        backup.create_backup(
            spark,
            {archive.SENSORS: awkward.sensors},
            backup_dir,
            backup_time.replace(hour=16),
        )

    assert (
        first_backup.endswith("/2024-04-04_08-05-00")
        and backup.find_backup(spark, backup_dir) == first_backup
    )
    assert all(
        ".zstd." in part_file.name for part_file in Path(backup_dir).rglob("part-*")
    )
    with pytest.raises(FileNotFoundError):
        backup.restore(
            spark, f"{backup_dir}/2024-04-04_16-05-00", str(tmp_path / "restored")
        )
    backup.restore(spark, first_backup, str(tmp_path / "restored"))
    for name in tables:
        assert_rows_equal(
            Archive(spark, tmp_path / "restored").read(name), awkward_tables()[name]
        )
    with pytest.raises(FileExistsError):
        backup.restore(spark, first_backup, str(tmp_path / "restored"))
