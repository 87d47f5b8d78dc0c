"""Test that appends and upserts are applied exactly once, even when interrupted at any step."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from railgauge.schemas import LONG, STRING, TIMESTAMP, build_schema
from railgauge.sources.files import StoragePath
from railgauge.sources.hours import HourSet
from railgauge.sources.table import TableLayout, Table
from tests.support import assert_rows_equal, jan_time, jan_date, settings, stopped_at

SCHEMA = build_schema(id=LONG, seen=TIMESTAMP, note=STRING)
LAYOUT = TableLayout("notes", SCHEMA, time="seen", key=("id",), order=("id",))
OLD = [
    (1, jan_time("08 10:00"), "old"),
    (2, jan_time("08 11:00"), None),
    (3, jan_time("09 10:00"), "old"),
]


@pytest.fixture
def rows(frame):
    return lambda values: frame(SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "notes"), LAYOUT)


def files(table, day):
    return sorted((Path(table.path) / f"period={day}").rglob("*.parquet"))


def test_append_is_idempotent_per_load_id_and_writes_plain_parquet(spark, table, rows):
    assert_rows_equal(table.read(), [])
    assert_rows_equal(table.append(rows(OLD), "first"), OLD)
    assert_rows_equal(table.append(rows(OLD[:1]), "second"), OLD[:1])
    assert_rows_equal(table.append(rows([]), "first"), OLD)
    assert_rows_equal(table.read(), OLD + OLD[:1])
    assert_rows_equal(
        spark.read.parquet(table.path).select(SCHEMA.names), OLD + OLD[:1]
    )


def test_append_rejects_path_traversal_in_load_id(table, rows):
    with pytest.raises(ValueError):
        table.append(rows(OLD), "../elsewhere")


def test_recover_discards_partially_staged_load(table, rows):
    with stopped_at(StoragePath, "touch"):
        table.append(rows(OLD), "first")
    table.recover()
    assert_rows_equal(table.read(), [])
    assert_rows_equal(table.append(rows(OLD), "first"), OLD)


@pytest.mark.parametrize("move", [1, 2, 3])
def test_retry_completes_partially_published_load_without_duplicates(table, rows, move):
    with stopped_at(StoragePath, "move_to", move):
        table.append(rows(OLD), "first")
    table.append(rows(OLD), "first")
    assert_rows_equal(table.read(), OLD)


def test_upsert_replaces_all_matching_rows_and_skips_unaffected_partitions(table, rows):
    table.append(rows(OLD + OLD[:1]))
    unaffected_files = files(table, jan_date(9))
    updates = [(1, jan_time("08 10:00"), "new"), (4, jan_time("10 10:00"), "new")]
    table.upsert(rows(updates))
    assert_rows_equal(table.read(), updates + OLD[1:])
    assert files(table, jan_date(9)) == unaffected_files


def test_upsert_can_move_last_row_out_of_partition(table, rows):
    table.upsert(rows(OLD))
    moved_rows = [(3, jan_time("08 12:00"), "moved")]
    table.upsert(rows(moved_rows), retired=rows(OLD[2:]))
    assert_rows_equal(table.read(), OLD[:2] + moved_rows)
    assert table.read_latest().agg(F.max("seen")).first()[0] == jan_time("08 12:00")


@pytest.mark.parametrize("move", [1, 2])
def test_recover_completes_rewrite_interrupted_at_any_rename(table, rows, move):
    table.append(rows(OLD))
    first_update = [(1, jan_time("08 10:00"), "new")]
    with stopped_at(StoragePath, "move_to", move):
        table.upsert(rows(first_update))
    table.recover()
    assert_rows_equal(table.read(), first_update + OLD[1:])

    second_update = [(1, jan_time("08 10:00"), "newer")]
    table.upsert(rows(second_update))
    table.recover()
    assert_rows_equal(table.read(), second_update + OLD[1:])


def test_update_copies_only_affected_history_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "notes"), LAYOUT, history=rows(OLD))
    new_rows = [(4, jan_time("08 10:30"), "added")]
    table.append(rows(new_rows))
    table.update(HourSet.of(rows(new_rows), "seen"), note=F.upper("note"))
    updated_rows = [
        (1, jan_time("08 10:00"), "OLD"),
        (4, jan_time("08 10:30"), "ADDED"),
    ]
    assert_rows_equal(table.read(), updated_rows + OLD[1:])
    assert_rows_equal(table.read_appended(), updated_rows[1:])
    assert table.periods() == [jan_date(8)]


def test_read_with_hour_filter_prunes_partitions(table, rows):
    table.append(rows(OLD))
    filtered_df = table.read(HourSet.of(rows(OLD[:1]), "seen"))
    assert_rows_equal(filtered_df, OLD[:1])
    assert all("period=2024-01-08" in path for path in filtered_df.inputFiles())


def test_publish_writes_once_and_renames_directories_not_files(spark, table, rows):
    updates = [(i, jan_time("08 10:00"), "new") for i in range(20)]
    table.append(rows(OLD))

    def spy_on(target, method):
        return mock.patch.object(
            target, method, autospec=True, side_effect=getattr(target, method)
        )

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        with spy_on(StoragePath, "move_to") as move_spy, spy_on(
            DataFrameWriter, "parquet"
        ) as write_spy:
            table.upsert(rows(updates))
    assert (
        len(files(table, jan_date(8))),
        move_spy.call_count,
        write_spy.call_count,
    ) == (20, 2, 1)
    assert_rows_equal(table.read(), updates + OLD[2:])


def test_small_files_in_closed_partitions_are_compacted_once(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "notes"), LAYOUT, history=rows(OLD))
    for load_index in range(3):
        table.append(rows(OLD), f"load{load_index}")
    open_partition_files = files(table, jan_date(9))
    with stopped_at(StoragePath, "move_to", 2):
        table.merge_files()
    table.recover()
    compacted_files = files(table, jan_date(8))
    table.merge_files()
    assert (
        len(compacted_files),
        files(table, jan_date(8)),
        files(table, jan_date(9)),
    ) == (1, compacted_files, open_partition_files)
    assert_rows_equal(table.not_yet_loaded(rows(OLD), "seen"), [])
    assert_rows_equal(table.append(rows(OLD), "load1"), OLD)
    assert_rows_equal(table.read(), OLD * 4)


def test_large_partition_is_compacted_to_target_file_size(spark, table, rows):
    for load_index in range(6):
        table.append(
            rows(
                [(50 * load_index + i, jan_time("08 10:00"), None) for i in range(50)]
                + OLD[2:]
            )
        )
    partition_bytes = sum(file.stat().st_size for file in files(table, jan_date(8)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.merge_files(target_bytes=partition_bytes // 3 + 1)
    assert table.file_counts() in (
        {jan_date(8): 2, jan_date(9): 6},
        {jan_date(8): 3, jan_date(9): 6},
    )


def test_replaces_hours_and_whole_partitions(table, rows):
    table.append(rows(OLD))
    table.replace_hours(HourSet.of(rows(OLD[:1]), "seen"), rows(OLD[2:]))
    assert_rows_equal(table.read(), OLD[1:])
    new_rows = [(9, jan_time("09 23:00"), "new")]
    table.replace_periods(rows(new_rows))
    assert_rows_equal(table.read(), OLD[1:2] + new_rows)
