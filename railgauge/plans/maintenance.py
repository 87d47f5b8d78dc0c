"""Table maintenance: corrections, refreshes, compaction and backups."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.jobs import backup, maintenance
from railgauge.jobs.hourly import FactTables, rebuild_hourly, refresh_hourly
from railgauge.operators.boards import (
    regional_stations,
    filter_station_boards,
    train_snapshots,
)
from railgauge.operators.rain_feed import rain_increment
from railgauge.operators.statuses import parse_statuses, extract_tracked_posts
from railgauge.partitioning import repartition_for_grouping, tasks_for
from railgauge.session import materialize, new_scratch_path, run_concurrently
from railgauge.sources.archive import HISTORY_TABLES, REFERENCE_TABLES, Archive
from railgauge.sources.external import read_table
from railgauge.sources.hours import HourSet
from railgauge.sources.warehouse import OBSERVATIONS, Warehouse


def upsert_integrated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hourly table from the landed inputs and return the inserted or updated rows."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stored_facts = FactTables.in_archive(archive)
    stations = regional_stations(archive.stations, archive.polling_list)
    boards = filter_station_boards(stations, archive.responses)
    _, *increments = run_concurrently(
        spark,
        partial(rebuild_hourly, stored_facts, archive.sensors, warehouse),
        lambda: materialize(train_snapshots(boards)),
        lambda: materialize(
            extract_tracked_posts(parse_statuses(archive.status_lines))
        ),
        lambda: materialize(
            rain_increment(archive.sensor_feed, archive.sensors, archive.readings)
        ),
    )
    new_facts = FactTables(*increments)
    affected_hours = HourSet.of(new_facts.times(), "data_ora")
    return refresh_hourly(
        stored_facts.union(new_facts), archive.sensors, warehouse, affected_hours
    )


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloaded readings and return the inserted or updated rows."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark, archive)
    return maintenance.merge_late_readings(
        archive.sensor_feed, archive.sensors, warehouse
    )


def refresh_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known train's last stored delay and its delay after applying detail responses."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return maintenance.refresh_train_states(
        archive.observations, archive.responses, warehouse
    )


def compact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the observations, deduplicated to one row per train and poll."""
    observations = Archive(spark, data_dir).observations
    return maintenance.compact_observations(observations, Warehouse.scratch(spark))


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observations as hourly files, compact them and report daily row and file counts."""
    table = Warehouse.scratch(spark).table(OBSERVATIONS)
    time_col = F.col("data_rilevazione")
    observations = Archive(spark, data_dir).observations
    columns = OBSERVATIONS.schema.fieldNames()
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), tasks_for(observations)
    )
    # Each hour of a day goes to a different partition, so no file mixes hours of the same day.
    num_day_buckets = math.ceil(num_partitions / 24)
    partition_id = 24 * F.pmod(
        F.unix_date(F.to_date(time_col)), F.lit(num_day_buckets)
    ) + F.hour(time_col)
    table.append(
        observations.repartitionById(24 * num_day_buckets, partition_id), as_dealt=True
    )

    files_before = table.file_counts()
    table.merge_files()
    file_stats = spark.createDataFrame(
        [
            (day, day < max(files_before), files_before[day], n)
            for day, n in table.file_counts().items()
        ],
        "data date, is_closed boolean, files_before bigint, files_after bigint",
    )
    # Compaction does not change any rows, so the earlier size estimate can be reused.
    row_counts = (
        repartition_for_grouping(table.read(), *columns, tasks=num_partitions)
        .groupBy(columns)
        .count()
    )
    daily_stats = row_counts.groupBy(F.to_date(time_col).alias("data")).agg(
        F.sum("count").alias("num_rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("ritardo") * F.col("count")).alias("delay_sum"),
    )
    report = daily_stats.join(file_stats, "data")
    return report.select(
        "data", "is_closed", *daily_stats.columns[1:], "files_before", "files_after"
    )


def reflag_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose stored flag changes when complaint stems must match at a word start."""
    return maintenance.reflag_complaints(
        Warehouse.scratch(spark, Archive(spark, data_dir))
    )


def backup_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and restore the stored tables, then report each table's size and time range."""
    archive = Archive(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "backup")
    tables = {
        name: read_table(spark, archive.path(name))
        for name in HISTORY_TABLES + REFERENCE_TABLES
    }
    saved_backup = backup.create_backup(spark, tables, f"{scratch_dir}/backups")
    return backup.describe_tables(
        backup.restore(spark, saved_backup, f"{scratch_dir}/restored")
    )
