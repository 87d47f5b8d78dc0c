"""A Spark data source for WARC web archives (ISO 28500), plain or with one gzip member per record.

The reader plans one partition per file or group of small files. Predicates on header columns are
pushed down: the reader parses each record's header first and skips the block of a non-matching
record without parsing, retaining or converting it. If gzip members declare their length, as those
written here do, decompression and checksum verification of that block are skipped as well.
"""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from railgauge.llm.gzip_members import open_members, compress_member
from railgauge.llm.runtime import resolve_file_system

# Header fields with a dedicated column. All others go into the `fields` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

_COMPARISON_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BATCH_BYTES, _BUFFER_BYTES = 4 << 20, 1 << 20
_RECORD_END = b"\r\n\r\n"
_BLANK_LINES = (b"\r\n", b"\n")


class WarcSource(api.DataSource):
    """The ``warc`` data source, whose rows follow `RECORD_SCHEMA`.

    Keys in ``fields`` are lowercased on read, and the values of a repeated field are joined with
    commas. An HTTP message is split into ``http_head`` and ``payload``, which keeps its transfer
    encoding. Any other block is read entirely as payload. Malformed or truncated records raise an
    error.

    Read options: ``payloads`` (false skips them and returns null), ``partition_bytes``, and
    ``pushdown`` (see `railgauge.llm.warc.read_warc`). Writes append files to a directory. Write
    options: ``level`` (gzip level; 0 disables compression) and ``file_bytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        reader_cls = (
            PushdownWarcReader if self.options.get("pushdown") == "true" else WarcReader
        )
        return reader_cls(
            self.options["path"],
            self.options.get("payloads", "true") == "true",
            int(self.options.get("partition_bytes", 16 << 20)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("web archives are only ever appended to")
        level = self.options.get("level", 2)
        file_bytes = self.options.get("file_bytes", 1 << 30)
        return WarcWriter(self.options["path"], int(level), int(file_bytes))


@dataclass
class WarcReader(api.DataSourceReader):
    """Reads a file, or all ``.warc`` and ``.warc.gz`` files under a directory."""

    location: str
    payloads: bool
    partition_bytes: int
    filters: tuple[api.Filter, ...] = ()

    def partitions(self) -> list[api.InputPartition]:
        fs, path = resolve_file_system(self.location)
        files = [fs.get_file_info(path)]
        if not files[0].is_file:
            listing = fs.get_file_info(FileSelector(path, recursive=True))
            files = [
                f
                for f in listing
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        file_groups, size = [[]], 0
        for file in sorted(files, key=lambda file: file.path):
            if file_groups[-1] and size + file.size > self.partition_bytes:
                file_groups.append([])
                size = 0
            file_groups[-1].append(file.path)
            size += file.size
        return [api.InputPartition(group) for group in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in (row for path in partition.value for row in self._records(path)):
            rows.append(row)
            if (size := size + len(row["payload"] or b"") + 1024) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    def _records(self, path: str) -> Iterator[dict]:
        fs, _ = resolve_file_system(self.location)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            for stream, length in (
                open_members(file) if path.endswith(".gz") else [(file, None)]
            ):
                yield from self._records_in(stream, length, path)

    def _records_in(
        self, stream: BinaryIO, length: int | None, path: str
    ) -> Iterator[dict]:
        """Yield matching records. A known stream ``length`` allows skipping the last block."""
        while row := _read_header(stream, path):
            end = stream.tell() + row["content_length"]
            if all(_evaluate_predicate(condition, row) for condition in self.filters):
                is_http = (
                    (row["content_type"] or "").lower().startswith("application/http")
                )
                row["http_head"] = _read_http_head(stream, end) if is_http else None
                row["payload"] = (
                    stream.read(end - stream.tell()) if self.payloads else None
                )
                yield row
            if row.get("payload") is None and end + len(_RECORD_END) == length:
                return
            stream.seek(end)
            if stream.read(len(_RECORD_END)) != _RECORD_END:
                raise ValueError(
                    f"{path}: record {row['record_id']} has the wrong length"
                )


class PushdownWarcReader(WarcReader):
    """A reader with predicate pushdown on header columns."""

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.filters = tuple(filter(_is_header_predicate, filters))
        return [
            condition for condition in filters if not _is_header_predicate(condition)
        ]


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Writes files with an ``.open`` suffix until job commit, so readers ignore failed attempts."""

    location: str
    level: int
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, folder = resolve_file_system(self.location)
        fs.create_dir(folder)
        records = (self._record(row) for b in iterator for row in b.to_pylist())
        paths = []
        for first in records:
            paths.append(
                f"{folder}/{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}"
            )
            with fs.open_output_stream(
                f"{paths[-1]}.open", buffer_size=_BUFFER_BYTES
            ) as file:
                size = file.write(first)
                while size < self.file_bytes and (record := next(records, None)):
                    size += file.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, folder = resolve_file_system(self.location)
        fs.create_dir(folder)
        paths = [path for message in messages for path in message.paths]
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda path: fs.move(f"{path}.open", path), paths))

    def _record(self, row: dict) -> bytes:
        block = (row.get("http_head") or "").encode("latin-1") + (
            row.get("payload") or b""
        )
        fields = [(name, row.get(column)) for column, name in HEADER_COLUMNS.items()]
        fields += [*(row.get("fields") or []), ("Content-Length", len(block))]
        lines = [f"{name}: {value}" for name, value in fields if value is not None]
        if any("\r" in line or "\n" in line for line in lines):
            raise ValueError(
                f"a header of record {row.get('record_id')} holds a line break"
            )
        record = (
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _RECORD_END
        )
        return compress_member(record, self.level) if self.level else record


def _read_header(stream: BinaryIO, path: str) -> dict | None:
    """Parse the next record's header into columns, or return None at end of file."""
    while (version := stream.readline(64)) in _BLANK_LINES:
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"{path}: expected a record, found {version!r}")
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not (length := fields.pop("content-length", "")).isdecimal():
        raise ValueError(f"{path}: a record has no length")
    row = {
        column: fields.pop(field.lower(), None)
        for column, field in HEADER_COLUMNS.items()
    }
    return {
        **row,
        "content_length": int(length),
        "fields": list(fields.items()),
        "file": path,
    }


def _read_http_head(stream: BinaryIO, end: int) -> str:
    lines, remaining = [], end - stream.tell()
    while line := stream.readline(remaining):
        lines.append(line)
        remaining -= len(line)
        if line in _BLANK_LINES:
            break
    return b"".join(lines).decode("latin-1")


def _is_header_predicate(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_predicate(condition.child)
    is_supported = isinstance(
        condition, (api.IsNull, api.IsNotNull, *_COMPARISON_OPERATORS)
    )
    return is_supported and condition.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_predicate(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_predicate(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None
        if value is None
        else _COMPARISON_OPERATORS[type(condition)](value, condition.value)
    )
