"""Binary storage for token ids with random access to individual documents.

Each document is a separate Zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary trained on serialized id arrays. A store is a directory containing:

- ``dictionary.zstd``;
- shards, each consisting of frames, an index with one `INDEX_ENTRY_DTYPE` entry per document, and a
  footer with the document count, the SHA-256 of the dictionary and a magic string;
- ``manifest.json``, which lists the shards in order. It is written last, and every task attempt
  uses a unique shard name, so output from failed or duplicate attempts is never read.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.llm.arrays import sizes_to_offsets, find_run_boundaries, slice_batches
from railgauge.llm.columns import select_id_and_text, sort_by_doc_id
from railgauge.llm.runtime import (
    resolve_file_system,
    create_output_folder,
    prepare_session,
)
from railgauge.llm.vocabulary import Vocabulary
from railgauge.sources.files import StoragePath

INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_FOOTER = struct.Struct("<Q32s8s")
_MAGIC = b"RGTOKEN1"
_DICTIONARY = "dictionary.zstd"
_MANIFEST = "manifest.json"
_SHARD_SCHEMA = "number long, name string, first_id long, last_id long, n_tokens long"

_MAX_SAMPLE_LENGTH = 8192
_SLICE_BYTES = 4 << 20


def write_tokens(
    documents: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    dictionary_bytes: int = 110 << 10,
    sample_documents: int = 4000,
    level: int = 3,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new store in ``doc_id`` order.

    The compression dictionary is trained on at most ``sample_documents`` texts of up to 8 KiB,
    sampled by hash from the whole corpus. It only affects file size. One shard is written per
    shuffle partition.

    A null or empty text is encoded as just the end id. Every row is written: duplicate ids are
    ordered deterministically and null ids sort last. Other columns are ignored. Empty input
    produces a store with no shards.
    """
    if not 0 <= end_id <= np.iinfo(vocabulary.id_type).max:
        raise ValueError(f"the end id {end_id} does not fit the vocabulary's ids")
    location = str(StoragePath.of(prepare_session(documents.sparkSession), location))
    fs, folder = create_output_folder(location)
    texts = select_id_and_text(documents)
    samples = _encode_and_serialize(
        _sample_short_texts(texts, sample_documents), vocabulary, end_id
    )
    files = _ShardFiles(
        location,
        _train_dictionary(samples, dictionary_bytes, level),
        vocabulary.id_type,
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch["doc_id"], _encode_and_serialize(batch["text"], vocabulary, end_id))
            for batch in slice_batches(batches, "text", _SLICE_BYTES)
        )
        if first := next(chunks, None):
            yield files.write(
                TaskContext.get().partitionId(), chain([first], chunks), level
            )

    shards = sorted(
        sort_by_doc_id(texts).mapInArrow(write_shard, _SHARD_SCHEMA).collect()
    )
    starts = sizes_to_offsets([shard.n_tokens for shard in shards]).tolist()
    manifest = {
        "dictionary_sha256": files.dictionary_hash.hex(),
        "id_type": files.id_type,
        "end_id": end_id,
        "shards": [
            {**shard.asDict(), "start": start} for shard, start in zip(shards, starts)
        ],
    }
    for name, data in (_DICTIONARY, files.dictionary), (
        _MANIFEST,
        json.dumps(manifest).encode(),
    ):
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as stream:
            stream.write(data)


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Read all documents in a store as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset within the store. ``ids`` is a binary column of
    little-endian unsigned 32-bit integers and includes the end id. A corrupt frame or a dictionary
    mismatch raises an error.
    """
    files, shards = _open_store(str(StoragePath.of(prepare_session(spark), location)))
    shard_offsets = [(shard["name"], shard["start"]) for shard in shards]

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from files.scan(*shard_offsets[shard_index])

    tasks = spark.range(len(shard_offsets), numPartitions=max(len(shard_offsets), 1))
    return tasks.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def fetch_tokens(location: str, doc_id: int) -> list[np.ndarray]:
    """Return each matching document's token ids, reading only its shard index and its frame."""
    files, shards = _open_store(location)
    matches = []
    for shard in shards:
        if (
            shard["first_id"] is not None
            and shard["first_id"] <= doc_id <= shard["last_id"]
        ):
            matches += files.fetch(shard["name"], doc_id)
    return matches


@dataclass(frozen=True)
class _ShardFiles:
    """Writes and reads the shards of one store."""

    location: str
    dictionary: bytes
    id_type: str

    @property
    def dictionary_hash(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def write(
        self,
        partition_id: int,
        chunks: Iterator[tuple[pa.Array, list[bytes]]],
        level: int,
    ) -> pa.RecordBatch:
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        fs, folder = resolve_file_system(self.location)
        name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}.tokens"
        index_chunks = []
        with fs.open_output_stream(f"{folder}/{name}") as stream:
            for doc_ids, arrays in chunks:
                frames = [compressor.compress(array) for array in arrays]
                entries = np.empty(len(frames), INDEX_ENTRY_DTYPE)
                entries["doc_id"], entries["has_id"] = (
                    doc_ids.fill_null(0),
                    doc_ids.is_valid(),
                )
                entries["n_bytes"] = list(map(len, frames))
                entries["n_tokens"] = [
                    len(a) // np.dtype(self.id_type).itemsize for a in arrays
                ]
                entries["offset"] = (
                    stream.tell() + sizes_to_offsets(entries["n_bytes"])[:-1]
                )
                stream.write(b"".join(frames))
                index_chunks.append(entries)
            index = np.concatenate(index_chunks)
            stream.write(
                index.tobytes() + _FOOTER.pack(len(index), self.dictionary_hash, _MAGIC)
            )
        non_null_ids = index["doc_id"][index["has_id"]].tolist() or [None]
        return pa.record_batch(
            {
                "number": [partition_id],
                "name": [name],
                "first_id": pa.array(non_null_ids[:1], pa.int64()),
                "last_id": pa.array(non_null_ids[-1:], pa.int64()),
                "n_tokens": [int(index["n_tokens"].sum())],
            }
        )

    def scan(self, name: str, shard_offset: int) -> Iterator[pa.RecordBatch]:
        with self._input(name) as shard:
            index = self._index(shard, name)
            starts = sizes_to_offsets(index["n_tokens"])[:-1]
            for first, end in pairwise(find_run_boundaries(starts * 4 // _SLICE_BYTES)):
                entries = index[first:end]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": shard_offset + starts[first:end],
                        "n_tokens": entries["n_tokens"].astype(np.int64),
                        "ids": [
                            ids.tobytes() for ids in self._documents(shard, entries)
                        ],
                    }
                )

    def fetch(self, name: str, doc_id: int) -> list[np.ndarray]:
        with self._input(name) as shard:
            index = self._index(shard, name)
            entries = index[index["has_id"] & (index["doc_id"] == doc_id)]
            return list(self._documents(shard, entries)) if len(entries) else []

    def _input(self, name: str) -> pa.NativeFile:
        fs, folder = resolve_file_system(self.location)
        return fs.open_input_file(f"{folder}/{name}")

    def _index(self, shard: pa.NativeFile, name: str) -> np.ndarray:
        end = shard.size() - _FOOTER.size
        n_documents, dictionary_hash, magic = _FOOTER.unpack(
            shard.read_at(_FOOTER.size, end)
        )
        if magic != _MAGIC or dictionary_hash != self.dictionary_hash:
            raise ValueError(
                f"{name} is cut short or was written with another dictionary"
            )
        size = n_documents * INDEX_ENTRY_DTYPE.itemsize
        return np.frombuffer(shard.read_at(size, end - size), INDEX_ENTRY_DTYPE)

    def _documents(
        self, shard: pa.NativeFile, entries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the token ids for each of a contiguous range of index entries."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        offsets = sizes_to_offsets(entries["n_bytes"]).tolist()
        frames = shard.read_at(offsets[-1], entries["offset"][0])
        for start, end in pairwise(offsets):
            ids = np.frombuffer(
                decompressor.decompress(frames[start:end]), self.id_type
            )
            yield ids.astype("<u4")


def _open_store(location: str) -> tuple[_ShardFiles, list[dict]]:
    fs, folder = resolve_file_system(location)
    with fs.open_input_file(f"{folder}/{_MANIFEST}") as stream:
        manifest = json.loads(stream.read())
    with fs.open_input_file(f"{folder}/{_DICTIONARY}") as stream:
        files = _ShardFiles(location, stream.read(), manifest["id_type"])
    if files.dictionary_hash.hex() != manifest["dictionary_sha256"]:
        raise ValueError(f"{location} was written with another dictionary")
    return files, manifest["shards"]


def _encode_and_serialize(
    texts: pa.Array, vocabulary: Vocabulary, end_id: int
) -> list[bytes]:
    end_bytes = np.array([end_id], vocabulary.id_type).tobytes()
    return [ids.tobytes() + end_bytes for ids in vocabulary.encode_texts(texts)]


def _sample_short_texts(texts: DataFrame, limit: int) -> pa.ChunkedArray:
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(texts.count(), 1)))
    sampled = texts.filter(
        (F.octet_length("text") <= _MAX_SAMPLE_LENGTH) & (bucket < limit)
    )
    return (
        sampled.select("text")
        .distinct()
        .orderBy(F.hash("text"))
        .limit(limit)
        .toArrow()["text"]
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a compression dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\0" + b"".join(samples)[: size - 1]
