"""BPE encoding via a table of distinct words, and decoding via a table of token pieces.

Spark tasks split the texts into words, and each distinct word is tokenized only once. Its token
ids are then joined back by position. A bounded number of the most frequent words are broadcast,
since they make up most of the text and would be hot keys in a shuffle. All other words go through
a shuffle join, so the table can grow without limit.

A document's ``ids`` are a single binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.llm.arrays import (
    RaggedArray,
    from_varints,
    sizes_to_offsets,
    to_contiguous_array,
    slice_batches,
    to_varints,
)
from railgauge.llm.columns import select_id_and_text
from railgauge.llm.runtime import prepare_session, store
from railgauge.llm.vocabulary import Vocabulary, split_into_words

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]

_BROADCAST_WORDS = 1 << 19
_LONGEST_BROADCAST_WORD = 32
_TEXT_BYTES, _PACKED_BYTES = 4 << 20, 1 << 19

_RARE_WORD_SCHEMA = "doc_id long, text_hash long, position long, word binary"
_WORD_RANKS_SCHEMA = "doc_id long, text_hash long, n_words long, ranks binary"
_DECODED_SCHEMA = "doc_id long, ids binary, text string"


class _FrequentWords(NamedTuple):
    """The broadcast part of the word table, sorted by descending frequency."""

    words: pa.BinaryArray
    ids: RaggedArray

    def ranks(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return each word's 1-based frequency rank, or 0 for a rare word."""
        indices = pc.index_in(words.dictionary, self.words).fill_null(-1).to_numpy()
        return (indices + 1)[words.indices.to_numpy()]


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    broadcast_words: int = _BROADCAST_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` the tokenizer produces for its full text.

    At most ``broadcast_words`` words of up to 32 bytes are broadcast; this does not affect the
    result. Special tokens are not added, but any that appear literally in a text get their ids.

    Null or empty text yields empty ``ids``. Duplicate rows and rows with a null or duplicate
    ``doc_id`` are encoded independently. Other columns are ignored; empty input gives empty output.
    """
    _, joined, assemble_ids = _join_word_table(documents, vocabulary, broadcast_words)
    return joined.mapInArrow(assemble_ids, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``, including special tokens.

    The first pass joins the distinct ids with the vocabulary's pieces and the second replaces each
    id with its piece, so documents are never shuffled. Null ``ids`` are treated as empty, unknown
    ids are skipped, and invalid UTF-8 becomes U+FFFD. Duplicate rows and rows with a null
    ``doc_id`` are preserved. Other columns are ignored.
    """
    df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return df.mapInArrow(
        partial(_decode_token_ids, _broadcast_token_pieces(df, "<u4", vocabulary)),
        _DECODED_SCHEMA,
    )


def encode_and_decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    broadcast_words: int = _BROADCAST_WORDS,
) -> DataFrame:
    """Run `encode` and then `decode` in one pass, taking the distinct ids from the word table."""
    word_table, joined, assemble_ids = _join_word_table(
        documents, vocabulary, broadcast_words
    )
    pieces = _broadcast_token_pieces(word_table, vocabulary.id_type, vocabulary)
    return joined.mapInArrow(
        lambda batches: _decode_token_ids(pieces, assemble_ids(batches)),
        _DECODED_SCHEMA,
    )


def _join_word_table(
    documents: DataFrame, vocabulary: Vocabulary, broadcast_words: int
) -> tuple[DataFrame, DataFrame, BatchTransform]:
    """Return the word table, word ranks joined with rare-word ids, and the id assembly function."""
    sc = prepare_session(documents.sparkSession).sparkContext
    # The hash distinguishes texts that share a doc_id.
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    word_table = store(
        texts.select("text")
        .mapInArrow(_count_words, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_encode_words, vocabulary), "word binary, count long, ids binary"
        )
    )
    frequent = sc.broadcast(
        _collect_frequent_words(word_table, broadcast_words, vocabulary.id_type)
    )

    # Use collect_set because duplicate rows emit the same word at the same position.
    ids_by_position = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    rare_ids = store(
        texts.mapInArrow(partial(_extract_rare_words, frequent), _RARE_WORD_SCHEMA)
        .join(word_table, "word")
        .groupBy(
            F.col("doc_id").alias("rare_id"), F.col("text_hash").alias("rare_hash")
        )
        .agg(ids_by_position.alias("rare_ids"))
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("rare_id")) & (
        F.col("text_hash") == F.col("rare_hash")
    )
    word_ranks = texts.mapInArrow(
        partial(_encode_word_ranks, frequent), _WORD_RANKS_SCHEMA
    )
    return (
        word_table,
        word_ranks.join(rare_ids, join_condition, "left"),
        partial(_assemble_token_ids, frequent),
    )


def _broadcast_token_pieces(
    df: DataFrame, id_type: str, vocabulary: Vocabulary
) -> Broadcast[pa.Table]:
    """Broadcast the pieces for the token ids in ``df``, at most one per vocabulary entry."""

    def extract_distinct_ids(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids", _TEXT_BYTES):
            ids = pc.unique(RaggedArray.from_binary(batch["ids"], id_type).values)
            yield pa.record_batch({"id": ids.cast(pa.int64())})

    spark = prepare_session(df.sparkSession)
    used_ids = df.select("ids").mapInArrow(extract_distinct_ids, "id long").distinct()
    pieces = used_ids.join(store(spark.createDataFrame(vocabulary.pieces())), "id")
    return spark.sparkContext.broadcast(pieces.toArrow().combine_chunks())


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _TEXT_BYTES):
        words, _ = split_into_words(batch["text"])
        counts = np.bincount(words.indices.to_numpy())
        yield pa.record_batch({"word": words.dictionary, "count": counts})


def _encode_words(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "word", _PACKED_BYTES):
        words = batch["word"].cast(pa.string()).to_numpy(zero_copy_only=False)
        yield batch.append_column("ids", vocabulary.encode_words(words).to_binary())


def _collect_frequent_words(
    word_table: DataFrame, limit: int, id_type: str
) -> _FrequentWords:
    """Collect up to ``limit`` of the most frequent short words, using a histogram of the counts."""
    short_words = word_table.filter(F.length("word") <= _LONGEST_BROADCAST_WORD)
    short_words = short_words.withColumn("level", F.floor(8 * F.log2("count")))
    levels = []
    for level, n_words in sorted(
        short_words.groupBy("level").count().collect(), reverse=True
    ):
        if (limit := limit - n_words) < 0:
            break
        levels.append(level)
    top_words = (
        short_words.filter(F.col("level").isin(levels))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return _FrequentWords(
        to_contiguous_array(top_words["word"]),
        RaggedArray.from_binary(top_words["ids"], id_type),
    )


def _extract_rare_words(
    frequent: Broadcast[_FrequentWords], batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text", _TEXT_BYTES):
        words, doc_offsets = split_into_words(batch["text"])
        positions = np.flatnonzero(frequent.value.ranks(words) == 0)
        doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
        rows = batch.select(["doc_id", "text_hash"]).take(doc_indices)
        rows = rows.append_column(
            "position", pa.array(positions - doc_offsets[doc_indices])
        )
        yield rows.append_column("word", words.take(positions).dictionary_decode())


def _encode_word_ranks(
    frequent: Broadcast[_FrequentWords], batches: Batches
) -> Batches:
    """Encode each document as varint word ranks, so the most frequent words take a single byte."""
    for batch in slice_batches(batches, "text", _TEXT_BYTES):
        words, doc_offsets = split_into_words(batch["text"])
        ranks = to_varints(frequent.value.ranks(words)).merged(doc_offsets)
        rows = batch.drop_columns("text").append_column(
            "n_words", pa.array(np.diff(doc_offsets))
        )
        yield rows.append_column("ranks", ranks.to_binary())


def _assemble_token_ids(
    frequent: Broadcast[_FrequentWords], batches: Batches
) -> Batches:
    frequent_ids = frequent.value.ids
    for batch in slice_batches(batches, "ranks", _PACKED_BYTES):
        rare_ids = RaggedArray.from_binary(
            batch["rare_ids"].flatten(), frequent_ids.values.dtype
        )
        indices = from_varints(RaggedArray.from_binary(batch["ranks"]).values) - 1
        indices[indices < 0] = len(frequent_ids) + np.arange(len(rare_ids))
        ids = frequent_ids.followed_by(rare_ids).take(indices)
        ids = ids.merged(sizes_to_offsets(batch["n_words"].to_numpy()))
        packed_ids = RaggedArray(ids.values.astype("<u4"), ids.offsets).to_binary()
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})


def _decode_token_ids(pieces: Broadcast[pa.Table], batches: Batches) -> Batches:
    piece_ids = to_contiguous_array(pieces.value["id"]).cast(pa.uint32())
    piece_bytes = pieces.value["piece"]
    for batch in slice_batches(batches, "ids", _TEXT_BYTES):
        ids = RaggedArray.from_binary(batch["ids"], "<u4")
        tokens = piece_bytes.take(pc.index_in(ids.values, piece_ids)).fill_null(b"")
        text_bytes = RaggedArray.from_binary(tokens).merged(ids.offsets)
        texts = pa.array(
            [text.tobytes().decode(errors="replace") for text in text_bytes],
            pa.string(),
        )
        yield batch.append_column("text", texts)
