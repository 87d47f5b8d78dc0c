"""Test that per-task sort and aggregation input stays bounded regardless of daily row volume."""

from __future__ import annotations

import json
import re
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railgauge import partitioning, schemas
from railgauge.jobs import backup, recovery
from railgauge.operators.boards import parse_boards
from railgauge.operators.lookups import build_train_states
from railgauge.operators.rain import hourly_rain, compute_sensor_rainfall
from railgauge.plans.maintenance import compact_small_files
from railgauge.session import cached, run_concurrently
from railgauge.sources import archive
from railgauge.sources.warehouse import OBSERVATIONS, Warehouse
from railgauge.streaming.hourly import LIVE_HOURLY, track_integrated_hourly
from railgauge.streaming.loads import ingest_trains
from tests.support import (
    assert_rows_equal,
    jan_time,
    mm,
    jan_date,
    get_query_plan,
    run_reference_query,
    write_archive,
)

NUM_ROWS = 3000
MAX_ROWS_PER_TASK = 600


@pytest.fixture(autouse=True)
def small_tasks():
    with mock.patch.object(partitioning, "TASK_BYTES", 16 << 10):
        yield


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Return an archive with one high-volume day of synthetic boards, observations and readings."""
    seed_rows = [
        (i, i % 100, jan_time("08 10:00") + timedelta(minutes=i // 100 * 10))
        for i in range(NUM_ROWS)
    ]

    def make_board_response(i, key, time):
        body = json.dumps([{"numeroTreno": key, "codiceCliente": 63, "ritardo": i % 7}])
        return i, "partenze", time, f"S{key}", None, None, 200, body

    tables = dict.fromkeys(archive.SCHEMAS, ()) | {
        archive.STATIONS: [(f"S{key}", None) for key in range(100)],
        archive.POLLING_LIST: [(f"S{key}",) for key in range(100)],
        archive.SENSORS: [(key, "MI") for key in range(99)],
        archive.RESPONSES: [make_board_response(*row) for row in seed_rows],
        archive.OBSERVATIONS: [(key, "S1", i % 7, time) for i, key, time in seed_rows]
        + [(1, None, None, jan_time("09 10:00"))] * 2,
        archive.READINGS: [
            (key, time, mm(i % 9) if i % 8 else None) for i, key, time in seed_rows
        ]
        + [(1, jan_time("08 10:00"), mm(-50)), (1, jan_time("09 10:00"), None)],
    }
    return archive.Archive(
        spark, write_archive(tmp_path_factory.mktemp("busy"), tables)
    )


@pytest.fixture
def sorts(spark):
    """Record the largest partition's row count for each ``sortWithinPartitions`` call."""
    df_class = type(spark.range(0))
    max_row_counts = []
    original_sort = df_class.sortWithinPartitions

    def record_sort(df, *columns):
        max_row_counts.append(get_max_partition_rows(df))
        return original_sort(df, *columns)

    with mock.patch.object(df_class, "sortWithinPartitions", record_sort):
        yield max_row_counts


@pytest.fixture
def groupings(spark):
    """Record the largest partition's row count per keyed ``groupBy`` on raw delays or readings."""
    df_class = type(spark.range(0))
    max_row_counts = []
    original_group_by = df_class.groupBy

    def record_group_by(df, *columns):
        if columns and {"ritardo", "valore"} & set(df.columns):
            max_row_counts.append(get_max_partition_rows(df))
        return original_group_by(df, *columns)

    with mock.patch.object(df_class, "groupBy", record_group_by):
        yield max_row_counts


def get_max_partition_rows(df):
    partition_counts_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return max((count for _, count in partition_counts_df.collect()), default=0)


def count_grouping_partitions(df):
    """Return the partition count of the pre-aggregation repartition in the query plan."""
    (num_partitions,) = re.findall(
        r", (\d+)\), REPARTITION_BY_NUM", get_query_plan(df, "simple")
    )
    return int(num_partitions)


def test_parsed_boards_are_read_from_cache_in_concurrent_action(spark, busy):
    def get_cached_plan():
        with cached(parse_boards(busy.responses)) as parsed_df:
            return get_query_plan(parsed_df.select("board"))

    assert "InMemoryTableScan" in run_concurrently(spark, get_cached_plan)[0]


def test_ingest_trains_bounds_sort_task_size(busy, warehouse, sorts):
    ingest_trains(
        busy.stream(archive.RESPONSES), busy.stations, warehouse
    ).awaitTermination()
    assert max(sorts) <= MAX_ROWS_PER_TASK
    loaded_df = warehouse.table(OBSERVATIONS).read()
    assert_rows_equal(
        loaded_df, run_reference_query("stream_train_snapshots", busy.folder)
    )


def test_ingest_trains_bounds_aggregation_task_size(busy, warehouse, groupings):
    ingest_trains(
        busy.stream(archive.RESPONSES), busy.stations, warehouse
    ).awaitTermination()
    assert max(groupings) <= MAX_ROWS_PER_TASK
    loaded_df = warehouse.table(OBSERVATIONS).read()
    assert_rows_equal(
        loaded_df, run_reference_query("stream_train_snapshots", busy.folder)
    )


@pytest.mark.parametrize(
    "needed, dealt", [(90, 180), (111, 200), (800, 200), (801, 1602)]
)
def test_repartition_exceeds_bypass_merge_threshold_only_to_avoid_oversized_tasks(
    busy, needed, dealt
):
    with mock.patch.object(partitioning, "tasks_for", return_value=needed):
        assert (
            count_grouping_partitions(
                partitioning.repartition_for_grouping(busy.observations, "numero")
            )
            == dealt
        )


def test_rain_aggregation_bounds_task_size_and_shuffles_raw_readings_once(busy):
    assert (
        get_max_partition_rows(
            compute_sensor_rainfall(busy.readings, busy.sensors, "reading")
        )
        <= MAX_ROWS_PER_TASK
    )
    summary_df = hourly_rain(busy.readings, busy.sensors)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)", get_query_plan(summary_df, "simple")
    )
    assert ["id_sensore" in keys for keys in shuffles] == [False, True]
    assert_rows_equal(summary_df, run_reference_query("hourly_rain", busy.folder))


def test_integrated_hourly_stream_bounds_task_size(busy, warehouse, sorts):
    streams = map(busy.stream, archive.HISTORY_TABLES)
    track_integrated_hourly(*streams, busy.sensors, warehouse).awaitTermination()
    # The batch produces about 1,000 aggregates, each covering six input rows.
    assert 6 * max(sorts) <= MAX_ROWS_PER_TASK
    hourly_df = warehouse.table(LIVE_HOURLY).read()
    assert_rows_equal(
        hourly_df, run_reference_query("stream_integrated_hourly", busy.folder)
    )


def test_restore_bounds_sort_task_size(spark, busy, tmp_path, sorts):
    saved_backup = recovery.back_up_store(
        busy, Warehouse.scratch(spark, busy), str(tmp_path / "backups")
    )
    _, restored_warehouse = recovery.restore_store(
        spark, saved_backup, str(tmp_path / "restored")
    )
    assert max(sorts) <= MAX_ROWS_PER_TASK
    assert_rows_equal(restored_warehouse.table(OBSERVATIONS).read(), busy.observations)


def test_build_train_states_finds_latest_delay_without_sorting(frame):
    earlier_ts = jan_time("08 10:00")
    later_ts = jan_time("08 10:00:00.000001")
    int_min, int_max = -(2**31), 2**31 - 1
    observations_by_train = {
        1: [(int_max, earlier_ts), (None, later_ts)],
        2: [(None, later_ts), (int_min, later_ts), (int_max, earlier_ts)],
        3: [(4, later_ts), (5, later_ts), (9, None)],
        4: [(1, None), (2, None)],
    }
    rows = [
        (train_number, "S1", *row)
        for train_number, train_rows in observations_by_train.items()
        for row in train_rows
    ]
    states_df = build_train_states(frame(schemas.OBSERVATIONS, rows))
    assert "Sort" not in get_query_plan(states_df)
    assert_rows_equal(
        states_df.select("numero", "stored_at", "old_ritardo", "ritardo"),
        [
            (1, later_ts, None, None),
            (2, later_ts, int_min, int_min),
            (3, later_ts, 5, 5),
            (4, None, 2, 2),
        ],
    )


def test_describe_tables_distributes_distinct_count_across_tasks(busy):
    stats_df = backup.describe_tables({"seen": busy.observations})
    assert count_grouping_partitions(stats_df) >= NUM_ROWS / MAX_ROWS_PER_TASK
    assert_rows_equal(
        stats_df,
        [
            (
                "seen",
                NUM_ROWS + 2,
                NUM_ROWS + 1,
                jan_time("08 10:00"),
                jan_time("09 10:00"),
            )
        ],
    )


def test_compaction_bounds_sort_task_size_and_writes_one_sorted_file(
    busy, warehouse, sorts
):
    table = warehouse.table(OBSERVATIONS)
    table.append(busy.observations.repartition(10), "first", as_dealt=True)
    table.merge_files()
    assert max(sorts) <= MAX_ROWS_PER_TASK
    (file,) = Path(table.path, "period=2024-01-08").rglob("*.parquet")
    arrow_table = pq.ParquetFile(file).read()
    assert arrow_table == arrow_table.sort_by(
        [(column, "ascending") for column in OBSERVATIONS.order]
    )
    assert_rows_equal(
        table.dump(), busy.observations.withColumn("load_id", F.lit("first"))
    )


def test_compaction_report_distributes_daily_counts_across_tasks(spark, busy):
    report_df = compact_small_files(spark, busy.folder)
    assert count_grouping_partitions(report_df) >= NUM_ROWS / MAX_ROWS_PER_TASK
    total_delay = sum(i % 7 for i in range(NUM_ROWS))
    assert_rows_equal(
        report_df,
        [
            (jan_date(8), True, NUM_ROWS, NUM_ROWS, total_delay, 5, 1),
            (jan_date(9), False, 2, 1, None, 1, 1),
        ],
    )
