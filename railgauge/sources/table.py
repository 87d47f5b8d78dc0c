"""Crash-safe appends and upserts on a time-partitioned Parquet directory.

Spark's built-in append duplicates rows when a job is rerun, and its partition overwrite can lose
a partition if interrupted during the commit. Each write therefore goes to a staging directory, is
marked ready, and is only then published in idempotent steps. A write interrupted before the ready
marker leaves the table unchanged; one interrupted after it is completed by `Table.recover`.

Data is stored as plain Parquet under ``period=YYYY-MM-DD/write=ID``, which any engine can read.
Publishing renames one directory per partition, regardless of its file count. A replaced partition
moves to ``_superseded``, where it stays until the owner's retention policy removes it. A table
supports one writer at a time and requires a file system with atomic renames, such as HDFS.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge import schemas
from railgauge.partitioning import (
    estimate_slot_bytes,
    small_shuffle_tasks,
    repartition_by_time_slot,
    tasks_for,
    estimate_partition_count,
)
from railgauge.session import cached, materialize, run_concurrently
from railgauge.sources.files import StoragePath, create_file_stream_reader
from railgauge.sources.hours import HourSet

_log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

_PERIOD_PREFIX = "period="
# Name prefix of writes that only compact files.
_MERGE_PREFIX = "merge-"

# Internal directories and markers next to the data. Spark ignores names with a leading underscore.
_STAGED_LOADS = "_staged_loads"
FINISHED_LOADS = "_finished_loads"
_STAGED_REWRITES = "_staged_rewrites"
_REPLACED_HISTORY = "_replaced_history"
_SUPERSEDED = "_superseded"
_PIECES = "_pieces"
_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a table.

    Attributes:
        name: The table's directory in the warehouse.
        schema: The table's schema.
        time: The non-null date or timestamp column used for partitioning.
        grain: The partition granularity.
        key: The columns on which an upsert matches rows.
        order: The sort columns within each file.
    """

    name: str
    schema: StructType
    time: str
    grain: Literal["day", "month"] = "day"
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def period(self) -> Column:
        """Return an expression for the start date of a row's partition."""
        return (
            F.to_date(self.time) if self.grain == "day" else F.trunc(self.time, "month")
        )

    def periods(self, hours: HourSet) -> set[date]:
        """Return the partitions that contain the given hours."""
        return {
            day if self.grain == "day" else day.replace(day=1) for day in hours.days()
        }


class Table:
    """A time-partitioned Parquet table.

    ``history`` holds earlier rows stored elsewhere. They are read as part of the table but never
    modified, and are copied only when their partition is rewritten (copy-on-write). Creating a
    working copy of a history therefore costs nothing, regardless of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        history: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._history = history
        self._folder = StoragePath.of(spark, path)
        self._columns = layout.schema.fieldNames()
        self._file_schema = schemas.build_schema(layout.schema, load_id=schemas.STRING)

    def periods(self) -> list[date]:
        """List the written partitions, oldest first."""
        return _list_partition_periods(self._folder)

    def read(self, hours: HourSet | None = None) -> DataFrame:
        """Read all rows, or only the given hours without listing any other partitions."""
        if hours is None:
            return self.dump().drop("load_id")
        in_hours = hours.contain(self.layout.time)
        return self._scan(self.layout.periods(hours), in_hours).drop("load_id")

    def read_periods(self, periods: Collection[date]) -> DataFrame:
        """Read all rows in the given partitions."""
        return self._whole(periods).drop("load_id")

    def read_latest(self) -> DataFrame:
        """Read a subset of the table that is guaranteed to contain its latest row."""
        for period in reversed(self.periods()):
            if not self._files([period]).isEmpty():
                return self._scan([period], F.col(self.layout.time) >= period).drop(
                    "load_id"
                )
        return self.read()

    def read_appended(self, hours: HourSet | None = None) -> DataFrame:
        """Read the rows added by `append`, optionally only from the partitions of ``hours``."""
        stored_df = self._files(
            self.periods() if hours is None else self.layout.periods(hours)
        )
        return stored_df.filter(F.col("load_id").isNotNull()).drop("load_id")

    def stream_written(self) -> DataFrame:
        """Stream the rows of each new file. A rewrite redelivers its entire partition."""
        reader = create_file_stream_reader(self.spark).options(
            ignoreMissingFiles=True, recursiveFileLookup=True
        )
        return reader.schema(self.layout.schema).parquet(
            f"{self.path}/{_PERIOD_PREFIX}*"
        )

    def not_yet_loaded(
        self, df: DataFrame, time_col: str, *extra_keys: str
    ) -> DataFrame:
        """Drop rows whose ``time_col``, such as a poll or download time, was already appended.

        If ``extra_keys`` are given, those columns must match as well.
        """
        self.recover()
        if not self._folder.exists():
            return df
        loaded_df = self.read_appended(HourSet.of(df, time_col))
        loaded_keys = loaded_df.select(
            F.col(self.layout.time).alias(time_col), *extra_keys
        ).distinct()
        return df.join(materialize(loaded_keys), [time_col, *extra_keys], "left_anti")

    def append(
        self, df: DataFrame, load_id: str | None = None, as_dealt: bool = False
    ) -> DataFrame:
        """Append the rows and return them as stored.

        Idempotent per ``load_id``: repeating an ID returns the rows of the original load.
        With ``as_dealt``, the shuffle is skipped and each task writes its own files.
        """
        load_id = load_id or uuid.uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", load_id):
            raise ValueError(
                f"a load id is made of letters, digits and dashes, not {load_id!r}"
            )
        self.recover()
        commit_dir = self._folder / FINISHED_LOADS / load_id
        if not commit_dir.exists():
            staging_dir = self._folder / _STAGED_LOADS / f"{load_id}.{uuid.uuid4().hex}"
            self._stage(df, staging_dir, as_dealt=as_dealt, load_id=load_id)
            self._publish_load(staging_dir)
        stored_df = self._files(_list_partition_periods(commit_dir / _PUBLISHED_MARKER))
        return stored_df.filter(F.col("load_id") == load_id).drop("load_id")

    def upsert(self, df: DataFrame, retired: DataFrame | None = None) -> None:
        """Upsert ``df`` by key, replacing all matching rows, and delete the ``retired`` rows.

        Only the partitions of these rows are rewritten. If the key does not determine a row's
        time, pass the stored version of the row in ``retired``.
        """
        self.recover()
        incoming_df = _with_null_load_id(df.select(self._columns))
        if self._history is None and not self._folder.exists():
            self._replace([], incoming_df)
            return
        key_cols = list(self.layout.key)
        with cached(incoming_df):
            affected_df = incoming_df.select(self._columns)
            if retired is not None:
                affected_df = affected_df.union(retired.select(self._columns))
            periods = self.layout.periods(HourSet.of(affected_df, self.layout.time))
            if periods:
                unchanged_df = self._whole(periods).join(
                    affected_df.select(key_cols), key_cols, "left_anti"
                )
                self._replace(periods, unchanged_df.unionByName(incoming_df))

    def replace_hours(self, hours: HourSet, df: DataFrame) -> None:
        """Overwrite the given hours with the rows of ``df`` that fall within them."""
        self.recover()
        if hours:
            periods = self.layout.periods(hours)
            in_hours = hours.contain(self.layout.time)
            incoming_df = _with_null_load_id(df.select(self._columns).filter(in_hours))
            self._replace(
                periods, self._whole(periods).filter(~in_hours).union(incoming_df)
            )

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite each partition present in ``df`` without reading its existing rows.

        The input is computed once and not cached: Spark uses the shuffle statistics to split a
        skewed partition across several tasks.
        """
        self.recover()
        rebalanced_df = df.withColumn("period", self.layout.period()).hint(
            "rebalance", "period"
        )
        with small_shuffle_tasks(self.spark):
            self._replace([], _with_null_load_id(rebalanced_df), as_dealt=True)

    def merge_files(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact files to about ``target_bytes``, except in the latest, still open partition.

        Load IDs are preserved. Partitions that have not grown since compaction are skipped.
        """
        self.recover()
        target_file_counts = {}
        for period in self.periods()[:-1]:
            partition_dir = _partition_path(self._folder, period)
            is_compacted = all(
                name.startswith(f"write={_MERGE_PREFIX}")
                for name in partition_dir.data_names()
            )
            file_count, size_bytes = (0, 0) if is_compacted else partition_dir.usage()
            if file_count > (target_count := math.ceil(size_bytes / target_bytes)):
                target_file_counts[period] = target_count
        if target_file_counts:
            staging_dir = (
                self._folder / _STAGED_REWRITES / f"{_MERGE_PREFIX}{uuid.uuid4().hex}"
            )
            self._stage_merged(target_file_counts, staging_dir)
            self._finish_rewrite(staging_dir)

    def file_counts(self) -> dict[date, int]:
        """Return the number of data files in each partition."""
        return {
            period: _partition_path(self._folder, period).usage()[0]
            for period in self.periods()
        }

    def dump(self) -> DataFrame:
        """Return all rows, including the ``load_id`` column."""
        return self._scan(self.periods(), F.lit(True))

    def restore(self, dump_df: DataFrame) -> None:
        """Populate a new table from a `dump`, which supersedes the history it includes."""
        # A stored dump is cheaper to reread than to cache.
        self._replace([], self._dealt_by_time(dump_df), as_dealt=True)
        for period in self.periods():
            _partition_path(self._folder / _REPLACED_HISTORY, period).make_folder()

    def update(self, hours: HourSet, **values: Column) -> None:
        """Set columns on every row of the given hours, rewriting only their partitions."""
        self.recover()
        if hours:
            periods = self.layout.periods(hours)
            in_hours = hours.contain(self.layout.time)
            updates = {
                name: F.when(in_hours, value).otherwise(F.col(name))
                for name, value in values.items()
            }
            self._replace(periods, self._whole(periods).withColumns(updates))

    def recover(self) -> None:
        """Publish the fully staged writes of an interrupted run. Only the writer may call this."""
        for name in (self._folder / _STAGED_LOADS).names():
            staging_dir = self._folder / _STAGED_LOADS / name
            if (staging_dir / _READY_MARKER).exists():
                self._publish_load(staging_dir)
        for name in (self._folder / _STAGED_REWRITES).names():
            staging_dir = self._folder / _STAGED_REWRITES / name
            if (staging_dir / _READY_MARKER).exists() and not (
                staging_dir / _PUBLISHED_MARKER
            ).exists():
                self._publish_rewrite(staging_dir)

    def _files(self, periods: Collection[date]) -> DataFrame:
        partition_dirs = [
            _partition_path(self._folder, period) for period in sorted(periods)
        ]
        existing_paths = [str(path) for path in partition_dirs if path.exists()]
        return self.spark.read.schema(self._file_schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    def _scan(self, periods: Collection[date], predicate: Column) -> DataFrame:
        df = self._files(periods)
        if self._history is not None:
            replaced_periods = _list_partition_periods(self._folder / _REPLACED_HISTORY)
            history_df = self._history.select(self._columns)
            if replaced_periods:
                history_df = history_df.filter(
                    ~self.layout.period().isin(replaced_periods)
                )
            df = df.union(_with_null_load_id(history_df))
        return df.filter(predicate)

    def _whole(self, periods: Collection[date]) -> DataFrame:
        min_time_filter = F.col(self.layout.time) >= min(periods, default=date.max)
        return self._scan(
            periods, min_time_filter & self.layout.period().isin(sorted(periods))
        )

    def _stage(
        self,
        df: DataFrame,
        staging_dir: StoragePath,
        periods: Collection[date] = (),
        *,
        as_dealt: bool,
        load_id: str | None = None,
    ) -> None:
        """Stage the rows, tagged with ``load_id`` if given or else with their existing load IDs.

        A directory is created for each of ``periods``, even if it has no rows.
        """
        schema = self.layout.schema if load_id else self._file_schema
        typed_df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema])
        if as_dealt:
            self._write(typed_df, staging_dir, load_id)
        else:
            with cached(typed_df):
                self._write(self._dealt(typed_df), staging_dir, load_id)
        for period in periods:
            _partition_path(staging_dir, period).make_folder()
        (staging_dir / _READY_MARKER).touch()

    def _stage_merged(
        self, target_file_counts: Mapping[date, int], staging_dir: StoragePath
    ) -> None:
        """Stage each given partition, sorted and compacted to at most its target file count.

        Sorting a full-size file takes gigabytes of memory, so rows are sorted in consecutive
        chunks and the task that writes the file only concatenates them.
        """
        min_partitions = sum(
            file_count for file_count in target_file_counts.values() if file_count > 1
        )
        df = self._dealt_by_time(
            self._files(target_file_counts), min_partitions, in_order=True
        )
        self._write(df, staging_dir / _PIECES)
        write_jobs = []
        for period, file_count in target_file_counts.items():
            chunk_dir, compacted_dir = _partition_path(
                staging_dir / _PIECES, period
            ), _partition_path(staging_dir, period)
            compacted_dir.make_folder()
            # Spark file names contain the task number, as in part-00012-ID.
            chunk_names = sorted(
                chunk_dir.data_names(), key=lambda name: int(name.split("-")[1])
            )
            boundaries = sorted(
                {len(chunk_names) * i // file_count for i in range(file_count + 1)}
            )
            for start, end in pairwise(boundaries):
                chunk_paths = [chunk_dir / name for name in chunk_names[start:end]]
                write_jobs.append(
                    partial(
                        self._string_together, chunk_paths, staging_dir, compacted_dir
                    )
                )
        parallelism = self.spark.sparkContext.defaultParallelism
        for start in range(0, len(write_jobs), parallelism):
            run_concurrently(self.spark, *write_jobs[start : start + parallelism])
        (staging_dir / _READY_MARKER).touch()

    def _string_together(
        self,
        chunk_paths: Sequence[StoragePath],
        staging_dir: StoragePath,
        target_dir: StoragePath,
    ) -> None:
        """Concatenate staged chunks into a single file in ``target_dir``, preserving row order."""
        output_file = chunk_paths[0]
        if len(chunk_paths) > 1:
            reader = self.spark.read.schema(self._file_schema)
            temp_dir = staging_dir / uuid.uuid4().hex
            df = reduce(
                DataFrame.union, [reader.parquet(str(path)) for path in chunk_paths]
            )
            df.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(str(temp_dir))
            (output_file,) = (temp_dir / name for name in temp_dir.data_names())
        output_file.move_to(target_dir / output_file.name)

    def _dealt(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Repartition into ranges small enough for one task to sort, even if periods are skewed."""
        layout = self.layout
        num_partitions = num_partitions or tasks_for(df)
        if num_partitions == 1:
            return df.repartition(layout.period())
        tiebreakers = layout.time, F.xxhash64(*self._columns)
        return df.repartitionByRange(
            num_partitions, layout.period(), *layout.order, *tiebreakers
        )

    def _dealt_by_time(
        self, df: DataFrame, min_partitions: int = 1, in_order: bool = False
    ) -> DataFrame:
        """Repartition stored rows into time ranges one task can sort, estimating sizes only once.

        With ``in_order``, the Spark partitions must follow the layout's sort order. Falls back to
        range partitioning when time alone cannot guarantee that.
        """
        time_col = self.layout.time
        sort_cols = self.layout.order
        slot_bytes = estimate_slot_bytes(df, time_col)
        total_bytes = sum(slot_bytes.values())
        num_partitions = max(estimate_partition_count(total_bytes), min_partitions)
        if num_partitions == 1 or not slot_bytes:
            return df.repartition(self.layout.period())
        bytes_per_partition = total_bytes / num_partitions
        if (
            in_order
            and sort_cols
            and (
                sort_cols[0] != time_col
                or max(slot_bytes.values()) > bytes_per_partition
            )
        ):
            return self._dealt(df, num_partitions)
        return repartition_by_time_slot(df, time_col, slot_bytes, bytes_per_partition)

    def _write(
        self, df: DataFrame, output_dir: StoragePath, load_id: str | None = None
    ) -> None:
        with_period_df = df.withColumn("period", self.layout.period())
        sorted_df = with_period_df.sortWithinPartitions("period", *self.layout.order)
        # Add the load ID last: during the sort it would use as much memory as a narrow row itself.
        output_df = (
            sorted_df.withColumn("load_id", F.lit(load_id)) if load_id else sorted_df
        )
        output_df.write.partitionBy("period").parquet(str(output_dir))

    def _publish_load(self, staging_dir: StoragePath) -> None:
        """Publish the staged partitions and keep the staging directory as the commit record."""
        for period in _list_partition_periods(staging_dir):
            _partition_path(staging_dir / _PUBLISHED_MARKER, period).touch()
            self._move_in(staging_dir, period)
        load_id, _attempt_id = staging_dir.name.split(".")
        staging_dir.move_to(self._folder / FINISHED_LOADS / load_id)
        _log.info("appended load %s to %s", load_id, self.path)

    def _replace(
        self, periods: Collection[date], df: DataFrame, as_dealt: bool = False
    ) -> None:
        staging_dir = self._folder / _STAGED_REWRITES / uuid.uuid4().hex
        self._stage(df, staging_dir, periods, as_dealt=as_dealt)
        self._finish_rewrite(staging_dir)

    def _finish_rewrite(self, staging_dir: StoragePath) -> None:
        """Publish a rewrite staged by this run and clean up its staging directory."""
        self._publish_rewrite(staging_dir)
        # Remove the marker first so a partially deleted directory is never treated as ready.
        (staging_dir / _READY_MARKER).remove()
        staging_dir.remove()

    def _publish_rewrite(self, staging_dir: StoragePath) -> None:
        """Replace the stored partitions with their staged versions."""
        for period in _list_partition_periods(staging_dir):
            if self._history is not None and not staging_dir.name.startswith(
                _MERGE_PREFIX
            ):
                _partition_path(self._folder / _REPLACED_HISTORY, period).make_folder()
            partition_dir = _partition_path(self._folder, period)
            superseded_dir = _partition_path(
                self._folder / _SUPERSEDED / staging_dir.name, period
            )
            if partition_dir.exists() and not superseded_dir.exists():
                partition_dir.move_to(superseded_dir)
            self._move_in(staging_dir, period)
        (staging_dir / _PUBLISHED_MARKER).touch()
        _log.info("published rewrite %s of %s", staging_dir.name, self.path)

    def _move_in(self, staging_dir: StoragePath, period: date) -> None:
        _partition_path(staging_dir, period).move_to(
            _partition_path(self._folder, period) / f"write={staging_dir.name}"
        )


def _with_null_load_id(df: DataFrame) -> DataFrame:
    return df.withColumn("load_id", F.lit(None).cast("string"))


def _partition_path(base_dir: StoragePath, period: date) -> StoragePath:
    return base_dir / f"{_PERIOD_PREFIX}{period.isoformat()}"


def _list_partition_periods(base_dir: StoragePath) -> list[date]:
    names = [name for name in base_dir.names() if name.startswith(_PERIOD_PREFIX)]
    return [date.fromisoformat(name.removeprefix(_PERIOD_PREFIX)) for name in names]
