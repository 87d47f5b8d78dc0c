"""Disaster recovery drill: restore the warehouse from a backup and resume loading."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.jobs import full_run, maintenance, recovery
from railgauge.session import materialize, new_scratch_path
from railgauge.sources.archive import STATUS_LINES, Archive
from railgauge.sources.warehouse import OBSERVATIONS, POLL_BOARDS_STATE, Warehouse

_DRILL_TIME = datetime(2024, 11, 5, tzinfo=timezone.utc)


def recover_store(
    spark: SparkSession, data_dir: str, at: datetime = _DRILL_TIME
) -> DataFrame:
    """Return each table's row count after restoring a backup and after the catch-up loads."""
    archive = Archive(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "drill")
    landing = Archive(spark, f"{scratch_dir}/landing")

    def run_load_cycle(
        reference_data: Archive,
        warehouse: Warehouse,
        responses: DataFrame,
        feed: DataFrame,
    ) -> None:
        new_observations = full_run.load_all(
            reference_data, landing.stream(STATUS_LINES), responses, feed, warehouse
        )
        # Existing train states already reflect all observations through the previous cycle.
        has_states = bool(warehouse.table(maintenance.TRAIN_STATES).periods())
        observations = (
            new_observations if has_states else warehouse.table(OBSERVATIONS).read()
        )
        maintenance.refresh_train_states(observations, responses, warehouse)

    def append_to_landing(status_lines: DataFrame) -> None:
        status_lines.write.mode("append").parquet(landing.path(STATUS_LINES))

    original_warehouse = Warehouse(spark, f"{scratch_dir}/lost", archive)
    append_to_landing(archive.status_lines.filter(F.col("received_at") < at))
    pre_backup_responses = archive.responses.filter(F.col("poll_ts") < at)
    run_load_cycle(
        archive,
        original_warehouse,
        pre_backup_responses,
        archive.sensor_feed.filter(F.col("download_ts") < at),
    )
    saved_backup = recovery.back_up_store(
        archive, original_warehouse, f"{scratch_dir}/backups", at
    )

    restored = recovery.restore_store(spark, saved_backup, f"{scratch_dir}/restored")
    restored_counts = materialize(_count_table_rows(*restored, "restored_rows"))
    append_to_landing(archive.status_lines.filter(F.col("received_at") >= at))
    run_load_cycle(*restored, archive.responses, archive.sensor_feed)
    return restored_counts.join(
        _count_table_rows(*restored, "final_rows"), "table_name"
    )


def _count_table_rows(
    reference_data: Archive, warehouse: Warehouse, count_col: str
) -> DataFrame:
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias(count_col))
        for name, df in recovery.read_stored_tables(reference_data, warehouse).items()
        if name != POLL_BOARDS_STATE.name
    ]
    return reduce(DataFrame.union, counts)
