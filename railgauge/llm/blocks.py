"""Aggregate over all word n-grams in a corpus without creating a Spark row per n-gram.

A corpus has as many n-grams as words, and a shuffled row is several times the size of a word, so
documents are stored in blocks of a few megabytes. Each block pre-aggregates its keys and sends one
packed row to each shard of the key space. The shard replies with one byte per key. A key is sent
once per block, however many documents contain it, so very common passages do not cause shard skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge.llm.arrays import (
    RaggedArray,
    release_buffers,
    find_run_boundaries,
    slice_batches,
)
from railgauge.llm.hashing import TokenizedTexts
from railgauge.llm.runtime import prepare_session, store

BLOCK_BYTES = 4 << 20
# A block holds at most 1.5 times this limit, so its text count fits in 16 bits.
_SOFT_MAX_TEXTS = 1 << 15

_BLOCK_SCHEMA = "block long, n_texts long, n_words long, documents binary"
_PACKET_SCHEMA = "block long, shard long, n_entries long, data binary"
_REPLY_PREFIX = "reply_"


class Block(NamedTuple):
    """A block's documents and its shard replies, keyed by name, with one byte per entry."""

    number: int
    documents: pa.RecordBatch
    replies: dict[str, np.ndarray]


class BlockEntries(NamedTuple):
    """A block's outgoing entries: the shard id and payload of each, in ascending shard order."""

    shards: np.ndarray
    data: RaggedArray

    @classmethod
    def of_records(
        cls, records: np.ndarray, hashes: np.ndarray, n_shards: int
    ) -> BlockEntries:
        """Build one entry per record, sharded by its 64-bit hash. Hashes must be ascending."""
        shards = (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        data = np.frombuffer(records.tobytes(), np.uint8)
        return cls(
            shards, RaggedArray(data, np.arange(len(records) + 1) * records[:1].nbytes)
        )


class ShardInput(NamedTuple):
    """A shard's input in block order: the entry count per block and the concatenated payloads."""

    n_entries: np.ndarray
    data: np.ndarray


def store_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Store rows with a ``text`` column as compressed blocks, numbered in row order."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        row_cost = block_bytes // _SOFT_MAX_TEXTS + 1
        for block_id, batch in enumerate(
            slice_batches(batches, "text", block_bytes, row_cost), first_block_id
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_texts": [len(batch)],
                    "n_words": [len(TokenizedTexts(batch["text"]).strings)],
                    "documents": [sink.getvalue().to_pybytes()],
                }
            )

    prepare_session(texts.sparkSession)
    return store(texts.mapInArrow(serialize_blocks, _BLOCK_SCHEMA))


def get_corpus_size(blocks: DataFrame) -> tuple[int, int]:
    """Return the total text and word counts across all blocks."""
    n_texts, n_words = blocks.agg(F.sum("n_texts"), F.sum("n_words")).first()
    return n_texts or 0, n_words or 0


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], pa.RecordBatch], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each deserialized block and return the resulting rows."""
    reply_names = [
        name.removeprefix(_REPLY_PREFIX)
        for name in blocks.columns
        if name.startswith(_REPLY_PREFIX)
    ]

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            reader = pa.ipc.open_stream(
                row["documents"][0].as_buffer(), options=options
            )
            replies = {
                n: RaggedArray.from_binary(row[_REPLY_PREFIX + n].flatten()).values
                for n in reply_names
            }
            yield func(
                Block(row["block"][0].as_py(), reader.read_next_batch(), replies)
            )
        release_buffers()

    return blocks.mapInArrow(process_blocks, schema)


def query_shards(
    blocks: DataFrame,
    reply_name: str,
    build_entries: Callable[[Block], BlockEntries],
    process_shard: Callable[[ShardInput], np.ndarray],
) -> DataFrame:
    """Shuffle each block's entries to their shards and join the replies back as ``reply_name``."""

    def build_packets(block: Block) -> pa.RecordBatch:
        entries = build_entries(block)
        boundaries = find_run_boundaries(entries.shards)
        return pa.record_batch(
            {
                "block": np.full(len(boundaries) - 1, block.number),
                "shard": entries.shards[boundaries[:-1]].astype(np.int64),
                "n_entries": np.diff(boundaries),
                "data": entries.data.merged(boundaries).to_binary(),
            }
        )

    def build_replies(packets: pa.Table) -> pa.Table:
        packets = packets.sort_by("block")
        sizes = packets["n_entries"].to_numpy()
        results = process_shard(
            ShardInput(sizes, RaggedArray.from_binary(packets["data"]).values)
        )
        data = RaggedArray.from_sizes(results.astype(np.uint8), sizes).to_binary()
        return packets.drop_columns("data").append_column("data", data)

    in_shard_order = F.sort_array(F.collect_list(F.struct("shard", "data")))["data"]
    replies = (
        map_blocks(blocks, build_packets, _PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(build_replies, _PACKET_SCHEMA)
        .repartition("block")
        .groupBy("block")
        .agg(in_shard_order.alias(_REPLY_PREFIX + reply_name))
    )
    # Force a sort-merge join: replies compress so well that their size on disk understates their
    # size in memory.
    return blocks.join(store(replies).hint("merge"), "block", "left")
