"""Runtime support for corpus operators: session config, code distribution and materialization."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from contextvars import copy_context
from importlib.resources import files
from urllib.parse import urlparse

from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from railgauge.session import cleaning_up, configure, materialize, new_scratch_path
from railgauge.sources.files import StoragePath

# Documents differ in length by orders of magnitude, so batches are bounded by bytes, not by rows.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(1 << 16),
}
# A single row can be several megabytes, so the Parquet writer must check its buffers after each row.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CODE_ARCHIVE = "railgauge-code.zip"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Limit Arrow batch sizes for Python tasks and ship this package to the executors once."""
    configure(spark)
    for key, value in _BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    if not any(name.endswith(_CODE_ARCHIVE) for name in spark.sparkContext.listFiles):
        archive = StoragePath.of(spark, new_scratch_path(spark, "code")) / _CODE_ARCHIVE
        archive.write(_zip_package())
        spark.sparkContext.addPyFile(str(archive))
    return spark


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, _TABLE_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_result(pipeline: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``pipeline`` and delete its intermediate tables."""
    outer_context = copy_context()
    with cleaning_up():
        return outer_context.run(store, pipeline())


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and a path within it."""
    if urlparse(location).scheme in ("", "file"):
        return LocalFileSystem(), location.removeprefix("file://").removeprefix("file:")
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def create_output_folder(location: str) -> tuple[FileSystem, str]:
    """Create a job's output directory, raising `FileExistsError` if it is not empty."""
    fs, output_dir = resolve_file_system(location)
    if fs.get_file_info(FileSelector(output_dir, allow_not_found=True)):
        raise FileExistsError(f"{location} is not empty")
    fs.create_dir(output_dir)
    return fs, output_dir


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    stack = [("railgauge", files("railgauge"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
