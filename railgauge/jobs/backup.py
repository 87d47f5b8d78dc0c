"""Create and restore timestamped, compressed backups of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.partitioning import repartition_for_grouping
from railgauge.session import run_concurrently
from railgauge.sources.files import StoragePath

_BACKUP_NAME_FORMAT = "%Y-%m-%d_%H-%M-%S"
_COMPLETION_MARKER = "_COMPLETE"
_PARQUET_SUFFIX = ".parquet"


def create_backup(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    backup_root: str,
    backup_time: datetime | None = None,
    metadata_dirs: Mapping[str, str] | None = None,
) -> str:
    """Copy the tables to a new subdirectory named after the UTC timestamp and return its path.

    ``metadata_dirs`` maps paths within the backup to small directories that are copied verbatim.
    Existing backups are never modified: reusing a timestamp raises ``FileExistsError``.
    """
    name = (backup_time or datetime.now(timezone.utc)).strftime(_BACKUP_NAME_FORMAT)
    backup_path = StoragePath.of(spark, backup_root) / name
    if backup_path.exists():
        raise FileExistsError(f"there already is a backup at {backup_path}")
    _copy_tables(spark, tables, backup_path, compression="zstd")
    for relative_path, source_dir in (metadata_dirs or {}).items():
        StoragePath.of(spark, source_dir).copy_to(backup_path / relative_path)
    (backup_path / _COMPLETION_MARKER).touch()
    return str(backup_path)


def find_backup(spark: SparkSession, backup_root: str, name: str | None = None) -> str:
    """Return the path of the named backup, defaulting to the latest complete one."""
    root = StoragePath.of(spark, backup_root)
    complete_backups = [
        entry
        for entry in root.data_names()
        if (root / entry / _COMPLETION_MARKER).exists()
    ]
    if not complete_backups:
        raise FileNotFoundError(f"{backup_root} holds no finished backup")
    return str(root / (name or complete_backups[-1]))


def require_complete_backup(spark: SparkSession, backup_dir: str) -> StoragePath:
    """Return the backup's path, raising ``FileNotFoundError`` if it has no completion marker."""
    backup_path = StoragePath.of(spark, backup_dir)
    if not (backup_path / _COMPLETION_MARKER).exists():
        raise FileNotFoundError(f"{backup_dir} is not a finished backup")
    return backup_path


def restore(
    spark: SparkSession, backup_dir: str, target_dir: str
) -> dict[str, DataFrame]:
    """Restore a complete backup to ``target_dir`` in archive layout and return the restored tables.

    Fails without restoring anything if any of the tables already exists in the target.
    """
    source = require_complete_backup(spark, backup_dir)
    target = StoragePath.of(spark, target_dir)
    entries = source.data_names()
    if conflicts := sorted(set(entries) & set(target.names())):
        raise FileExistsError(f"{target_dir} already holds {', '.join(conflicts)}")
    backup_tables = {
        entry.removesuffix(_PARQUET_SUFFIX): spark.read.parquet(str(source / entry))
        for entry in entries
    }
    _copy_tables(spark, backup_tables, target, compression=None)
    return {
        name: spark.read.schema(df.schema).parquet(
            str(target / (name + _PARQUET_SUFFIX))
        )
        for name, df in backup_tables.items()
    }


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct row count and time range, for validating a copy."""
    return reduce(
        DataFrame.union, [_describe_table(name, df) for name, df in tables.items()]
    )


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    time_cols = [
        F.col(column) for column, dtype in df.dtypes if dtype.startswith("timestamp")
    ]
    time_col = (time_cols[0] if time_cols else F.lit(None)).cast("timestamp")
    grouped = repartition_for_grouping(df, *df.columns).groupBy(*df.columns)
    distinct_df = grouped.agg(F.count("*").alias("_copies"))
    return distinct_df.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("num_rows"),
        F.count("*").alias("distinct_rows"),
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
    )


def _copy_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target_dir: StoragePath,
    compression: str | None,
) -> None:
    write_tasks = [
        partial(
            df.write.parquet,
            str(target_dir / (name + _PARQUET_SUFFIX)),
            compression=compression,
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, *write_tasks)
