"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from railgauge.sources.files import StoragePath

# Settings required in every session, including one supplied by the caller.
REQUIRED_SETTINGS = {
    # Stored timestamps are timezone-naive; only UTC preserves them as written.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with duplicate keys is still well-formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Tuning for sessions created by this package.
TUNING_SETTINGS = {
    "spark.ui.enabled": "false",
    # Unlike the default encoding, this one has statistics, so timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized_paths: ContextVar[list[StoragePath]] = ContextVar("materialized")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("railgauge").config(
        map={**TUNING_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may go without it and gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railgauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/railgauge/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back.

    This truncates the lineage, and the result survives executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the result only if it is below the broadcast threshold
    and shuffles it otherwise. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**(options or {})).parquet(path)
    if (tracked_paths := _materialized_paths.get(None)) is not None:
        tracked_paths.append(StoragePath.of(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cleaning_up() -> Iterator[None]:
    """Track the tables written by `materialize` in this context and delete them on exit."""
    tracked_paths: list[StoragePath] = []
    token = _materialized_paths.set(tracked_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in tracked_paths:
            path.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in this context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""

    def run_in_session(action: Callable[[], Any]) -> Any:
        # Without an active session, a thread uses default settings and so misses cached plans.
        spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(run_in_session), action)
            for action in actions
        ]
        return [future.result() for future in futures]
