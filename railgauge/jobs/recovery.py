"""Back up and restore a store, including the state needed to resume ingestion.

A store consists of the reference tables and the ingested warehouse tables. The hourly table, the
live tables and other derived outputs are excluded: their jobs rebuild them from the restored store.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railgauge.jobs import backup
from railgauge.jobs.maintenance import TRAIN_STATES
from railgauge.session import run_concurrently
from railgauge.sources.archive import REFERENCE_TABLES, Archive
from railgauge.sources.files import StoragePath
from railgauge.sources.table import FINISHED_LOADS
from railgauge.sources.warehouse import (
    LOADED_TABLES,
    POSTS,
    REJECTED_STATUSES,
    Warehouse,
)
from railgauge.streaming.runner import CHECKPOINT_DIR

_BACKUP_TABLES = (*LOADED_TABLES, TRAIN_STATES)

# Poll and download progress can be derived from the loaded rows, but only these directories
# record which status lines have been read.
_PROGRESS_PATHS = (
    f"{CHECKPOINT_DIR}/collect_posts",
    *[f"{layout.name}/{FINISHED_LOADS}" for layout in (POSTS, REJECTED_STATUSES)],
)
_PROGRESS_BACKUP_DIR = "_progress"


def read_stored_tables(
    registries: Archive, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Return all tables in a store, keyed by name. Ingested rows include their load id."""
    tables = {name: registries.read(name) for name in REFERENCE_TABLES}
    return tables | {
        layout.name: warehouse.table(layout).dump() for layout in _BACKUP_TABLES
    }


def back_up_store(
    registries: Archive,
    warehouse: Warehouse,
    backup_root: str,
    taken_at: datetime | None = None,
) -> str:
    """Create a dated backup of a store and return its path. Loads must not run concurrently."""
    for layout in _BACKUP_TABLES:
        warehouse.table(layout).recover()
    progress_paths = {
        f"{_PROGRESS_BACKUP_DIR}/{name}": warehouse.path(name)
        for name in _PROGRESS_PATHS
    }
    tables = read_stored_tables(registries, warehouse)
    return backup.create_backup(
        warehouse.spark, tables, backup_root, taken_at, progress_paths
    )


def restore_store(
    spark: SparkSession, backup_dir: str, target_dir: str
) -> tuple[Archive, Warehouse]:
    """Restore the reference tables and warehouse from a complete backup into an empty directory.

    Ingestion can then resume there from the same landed input as before.
    """
    source = backup.require_complete_backup(spark, backup_dir)
    target = StoragePath.of(spark, target_dir)
    if target.names():
        raise FileExistsError(f"{target_dir} is not empty")
    snapshot = Archive(spark, backup_dir)
    registries = Archive(spark, target_dir)
    warehouse = Warehouse(spark, target_dir)
    run_concurrently(
        spark,
        *[
            partial(snapshot.read(name).write.parquet, registries.path(name))
            for name in REFERENCE_TABLES
        ],
        *[
            partial(
                warehouse.table(layout).restore,
                spark.read.parquet(snapshot.path(layout.name)),
            )
            for layout in _BACKUP_TABLES
        ],
    )
    for name in _PROGRESS_PATHS:
        (source / _PROGRESS_BACKUP_DIR / name).copy_to(target / name)
    return registries, warehouse
