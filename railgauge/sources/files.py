"""File operations on any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass, replace

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


@dataclass(frozen=True)
class StoragePath:
    """A Hadoop file system path, with file operations that the DataFrame API does not provide."""

    location: str
    _system: JavaObject
    _path_class: JavaClass
    _jvm: JVMView

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> StoragePath:
        """Resolve ``location`` using the session's Hadoop configuration."""
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = path_class(location)
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        return cls(fs.makeQualified(path).toString(), fs, path_class, spark._jvm)

    def __truediv__(self, name: str) -> StoragePath:
        return replace(self, location=f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    @property
    def name(self) -> str:
        """The final path component."""
        return self.location.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path())

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._system.getFileStatus(self._path()).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path()) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def data_names(self) -> list[str]:
        """Return the names of the entries that Spark reads, excluding marker and checksum files."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def usage(self) -> tuple[int, int]:
        """Return the number of files under this folder and their total size in bytes."""
        summary = self._system.getContentSummary(self._path())
        return summary.getFileCount(), summary.getLength()

    def first_line(self) -> str:
        """Return the first line of a plain or compressed UTF-8 file, or "" if the file is empty."""
        codec_factory_class = (
            self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        codec = codec_factory_class(self._system.getConf()).getCodec(self._path())
        stream = self._system.open(self._path())
        if codec is not None:
            stream = codec.createInputStream(stream)
        java_io = self._jvm.java.io
        with closing(
            java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        ) as reader:
            return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._system.mkdirs(self._path())

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self._system.createNewFile(self._path())

    def write(self, data: bytes) -> None:
        """Write ``data`` to a new file. Fails if the file already exists."""
        with closing(self._system.create(self._path(), False)) as stream:
            stream.write(data)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        destination = target._path()
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(), destination
        ):
            raise OSError(f"could not move {self} to {target}")

    def copy_to(self, target: StoragePath) -> None:
        """Copy this file or folder if it exists. Intended for small metadata files, not tables."""
        if self.exists():
            copy_args = self._system, self._path(), target._system, target._path()
            copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
            if not copy(*copy_args, False, self._system.getConf()):
                raise OSError(f"could not copy {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller has just created."""
        self._system.delete(self._path(), True)

    def _path(self) -> JavaObject:
        return self._path_class(self.location)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming reader that picks up files regardless of their modification time.

    Each micro-batch reads all new files unless ``files_per_batch`` is set. A limit can split a poll
    or download across batches, so use it only for jobs that process each row independently.
    """
    # Spark skips files more than maxFileAge older than the newest; a million years disables this.
    reader = spark.readStream.option("maxFileAge", "365000000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
