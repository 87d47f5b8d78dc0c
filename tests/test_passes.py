"""Tests that jobs avoid redundant scans without changing their results."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railgauge import partitioning, schemas
from railgauge.jobs import maintenance
from railgauge.plans.maintenance import compact_small_files
from railgauge.plans.recovery import recover_store
from railgauge.sources import archive
from railgauge.sources.table import Table
from railgauge.sources.warehouse import OBSERVATIONS
from tests.support import (
    assert_rows_equal,
    jan_time,
    jan_date,
    settings,
    run_reference_query,
    write_archive,
)

MAX_ROWS_PER_TASK = 300


def make_observations(start, num_polls, num_trains):
    """Generate synthetic observations for each train at 10-minute intervals."""
    poll_times = [
        jan_time(start) + timedelta(minutes=10 * poll) for poll in range(num_polls)
    ]
    return [
        (train, "S1", train % 7, time)
        for time in poll_times
        for train in range(num_trains)
    ]


EDGE_CASE_ROWS = [
    (None, None, None, jan_time("07 23:59:59")),
    (1, "", 3, jan_time("08 00:00")),
] * 2
SKEWED_DAY_ROWS = (
    EDGE_CASE_ROWS
    + make_observations("08 10:00", 20, 50)
    + make_observations("09 10:00", 2, 20)
    + make_observations("10 10:00", 1, 5)
)
SKEWED_POLL_ROWS = SKEWED_DAY_ROWS + make_observations("08 11:05", 1, 1000)


@pytest.fixture(autouse=True)
def small_tasks():
    with mock.patch.object(partitioning, "TASK_BYTES", 16 << 10):
        yield


@pytest.fixture
def reads(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def counted(reads):
    """Return a helper that instruments a DataFrame to increment ``reads`` for each row read."""

    def record_read():
        reads.add(1)
        return True

    return lambda df: df.filter(F.udf(record_read, "boolean").asNondeterministic()())


def count_rows_per_sorted_file(table):
    """Return the row count of each file, asserting that it follows the table's sort order."""
    arrow_tables = [
        pq.ParquetFile(path).read()
        for path in Path(table.path).glob("period=*/*/*.parquet")
    ]
    sort_keys = [(name, "ascending") for name in table.layout.order]
    assert all(
        arrow_table == arrow_table.sort_by(sort_keys, null_placement="at_start")
        for arrow_table in arrow_tables
    )
    return [arrow_table.num_rows for arrow_table in arrow_tables]


@pytest.mark.parametrize(
    "rows", [SKEWED_DAY_ROWS, SKEWED_POLL_ROWS, EDGE_CASE_ROWS, []]
)
def test_restore_scans_dump_once_for_sizing_and_once_for_writing(
    frame, warehouse, counted, reads, rows
):
    table = warehouse.table(OBSERVATIONS)
    dump_df = frame(schemas.OBSERVATIONS, rows).withColumn("load_id", F.lit("first"))
    table.restore(counted(dump_df))
    assert reads.value == 2 * len(rows)
    assert max(count_rows_per_sorted_file(table), default=0) <= MAX_ROWS_PER_TASK
    assert_rows_equal(table.dump(), dump_df)


def test_repartition_by_time_slot_keeps_rows_with_null_timestamps(frame):
    df = frame(schemas.OBSERVATIONS, SKEWED_DAY_ROWS + [(1, "S1", 2, None)])
    slot_bytes = partitioning.estimate_slot_bytes(df, "data_rilevazione")
    assert_rows_equal(
        partitioning.repartition_by_time_slot(
            df, "data_rilevazione", slot_bytes, 16 << 10
        ),
        df,
    )


def test_recovery_merges_only_new_observations_into_train_states(
    spark, tmp_path, warehouse
):
    # The API responses are synthetic.
    board_json = (
        '[{"numeroTreno": 1, "codOrigine": "S1", "codiceCliente": 63, "ritardo": 9}]'
    )
    observations = [
        (1, "S1", 2),
        (2, "S1", None),
        (2, "S1", None),
        (3, None, 1),
        (None, "S1", 4),
    ]
    tables = dict.fromkeys(archive.SCHEMAS, ()) | {
        archive.STATIONS: [("S1", None)],
        archive.POLLING_LIST: [("S1",)],
        archive.OBSERVATIONS: [(*row, jan_time("08 08:00")) for row in observations],
        archive.RESPONSES: [
            (
                1,
                "andamentoTreno",
                jan_time("08 09:00"),
                None,
                1,
                "S1",
                200,
                '{"ritardo": 5}',
            ),
            (
                2,
                "andamentoTreno",
                jan_time("09 09:00"),
                None,
                2,
                "S1",
                200,
                '{"ritardo": 6}',
            ),
            (3, "partenze", jan_time("09 10:00"), "S1", None, None, 200, board_json),
        ],
    }
    original_refresh = maintenance.refresh_train_states
    with mock.patch.object(
        maintenance, "refresh_train_states", wraps=original_refresh
    ) as refresh_spy:
        recover_store(
            spark, write_archive(tmp_path / "source", tables), jan_time("09 00:00")
        )
    (history_df, early_responses_df, _), (
        new_observations_df,
        responses_df,
        restored,
    ) = (call.args for call in refresh_spy.call_args_list)
    assert_rows_equal(new_observations_df, [(1, "S1", 9, jan_time("09 10:00"))])

    original_refresh(history_df, early_responses_df, warehouse)
    original_refresh(restored.table(OBSERVATIONS).read(), responses_df, warehouse)
    assert_rows_equal(
        *[
            store.table(maintenance.TRAIN_STATES).read()
            for store in (restored, warehouse)
        ]
    )


@pytest.mark.parametrize(
    "rows, order, passes",
    [
        (SKEWED_DAY_ROWS, OBSERVATIONS.order, 2),
        (SKEWED_POLL_ROWS, OBSERVATIONS.order, 3),
        (SKEWED_DAY_ROWS, ("numero",), 3),
    ],
)
def test_merge_files_samples_range_bounds_only_if_time_slots_cannot_preserve_order(
    frame, warehouse, counted, reads, rows, order, passes
):
    table = warehouse.table(replace(OBSERVATIONS, order=order))
    read_files = Table._files
    table.append(frame(schemas.OBSERVATIONS, rows).repartition(4), as_dealt=True)
    with mock.patch.object(
        Table, "_files", lambda *args: counted(read_files(*args)).coalesce(1)
    ):
        table.merge_files()
    assert reads.value <= passes * len(rows)
    assert [table.file_counts()[jan_date(day)] for day in (7, 8, 9)] == [1, 1, 1]
    assert sum(count_rows_per_sorted_file(table)) == len(rows)
    assert_rows_equal(table.read(), rows)


@pytest.mark.parametrize(
    "rows, days",
    [
        (
            EDGE_CASE_ROWS,
            [
                (jan_date(7), True, 2, 1, None, 1, 1),
                (jan_date(8), False, 2, 1, 6, 1, 1),
            ],
        ),
        ([], []),
    ],
)
def test_file_compaction_report_scans_table_once(
    spark, tmp_path, counted, reads, rows, days
):
    source_dir = write_archive(tmp_path, {archive.OBSERVATIONS: rows})
    original_read = Table.read
    with mock.patch.object(Table, "read", lambda table: counted(original_read(table))):
        assert_rows_equal(compact_small_files(spark, source_dir), days)
    assert reads.value == len(rows)


@pytest.mark.parametrize(
    "rows",
    [SKEWED_POLL_ROWS, EDGE_CASE_ROWS * 500 + [(1, None, 9, jan_time("08 00:00"))], []],
)
def test_compact_observations_runs_at_most_three_spark_jobs(
    spark, tmp_path, warehouse, rows
):
    source = archive.Archive(
        spark, write_archive(tmp_path, {archive.OBSERVATIONS: rows})
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", warehouse.folder)
    try:
        compacted_df = maintenance.compact_observations(source.observations, warehouse)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(
        compacted_df, run_reference_query("compact_observations", source.folder)
    )
    assert 1 <= len(sc.statusTracker().getJobIdsForGroup(warehouse.folder)) <= 3


def test_compact_observations_splits_skewed_day_across_tasks(spark, frame, warehouse):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    min_partition_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    with settings(spark, min_partition_conf | {advisory_size_key: "64m"}):
        maintenance.compact_observations(
            frame(schemas.OBSERVATIONS, SKEWED_POLL_ROWS), warehouse
        )
        assert spark.conf.get(advisory_size_key) == "64m"
    assert (
        max(
            count_rows_per_sorted_file(
                warehouse.table(maintenance.COMPACT_OBSERVATIONS)
            )
        )
        <= MAX_ROWS_PER_TASK
    )
