"""Passage-level deduplication across the corpus, with a count-min sketch as a prefilter.

1. Each block of documents builds a sparse sketch of its word windows. Sketches are merged one
   stripe per shard, so the full sketch scales with the corpus but no worker holds multiple stripes.
2. A count-min sketch never underestimates, so windows with a count of one are unique. Only the
   remaining candidates are grouped exactly, by a 128-bit hash of their words.
3. Each block removes the words covered by windows that are not the first occurrence in their group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railgauge.llm.arrays import (
    from_varints,
    sizes_to_offsets,
    find_run_boundaries,
    to_varints,
)
from railgauge.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockEntries,
    ShardInput,
    query_shards,
    get_corpus_size,
    map_blocks,
    store_blocks,
)
from railgauge.llm.columns import select_id_and_text, sort_by_doc_id
from railgauge.llm.hashing import TokenizedTexts, window_hashes

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string,"
    " removed array<struct<start: long, end: long>>"
)


def remove_repeats(
    documents: DataFrame,
    window_words: int = 20,
    *,
    depth: int = 2,
    cells_per_word: float = 8.0,
    block_bytes: int = BLOCK_BYTES,
    shard_words: int = 1 << 19,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or starts earlier in the same one.
    Duplicates are detected on the original input, before any removal. Each input row produces
    ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by spaces) and
    ``removed`` (half-open word ranges).

    The sketch has ``depth`` rows, each with ``cells_per_word`` counters per word in the corpus. The
    keyword-only arguments trade memory against shuffle size and never affect the result.

    Null texts have no words, and texts shorter than a window keep all their words. Rows that share
    an id are separate documents in a deterministic order, so one copy of a duplicate row keeps its
    words. Null ids sort last. Texts are processed in full and other columns are ignored. Empty
    input produces empty output.
    """
    if min(window_words, depth, shard_words) < 1 or cells_per_word <= 0:
        raise ValueError("the window and the sizes of the sketch must be positive")
    blocks = store_blocks(sort_by_doc_id(select_id_and_text(documents)), block_bytes)
    _, n_words = get_corpus_size(blocks)
    stripe_cells = max(1, round(shard_words * cells_per_word))
    finder = _RepeatFinder(
        window_words, depth, n_words // shard_words + 1, stripe_cells
    )
    blocks = query_shards(blocks, "repeated", finder.block_sketch, finder.merge_stripe)
    blocks = query_shards(
        blocks, "earlier", finder.suspect_windows, _seen_in_earlier_block
    )
    return map_blocks(blocks, finder.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _RepeatFinder:
    """Per-block deduplication passes. Each sketch row has ``n_shards`` stripes of counters."""

    window_words: int
    depth: int
    n_shards: int
    stripe_cells: int

    def block_sketch(self, block: Block) -> BlockEntries:
        """Delta-encode the block's non-zero counter indices, each with a flag bit for count > 1."""
        _, _, hashes = self._windows(block)
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        stripes, cells = np.divmod(cells, self.stripe_cells)
        deltas = np.diff(cells, prepend=0)
        stripe_starts = find_run_boundaries(stripes)[:-1]
        deltas[stripe_starts] = cells[stripe_starts]
        return BlockEntries(stripes, to_varints(deltas << 1 | (counts > 1)))

    def merge_stripe(self, shard: ShardInput) -> np.ndarray:
        """Merge one stripe across all block sketches and flag entries whose counter exceeds 1."""
        entries = from_varints(shard.data)
        prefix_sums = sizes_to_offsets(entries >> 1)
        cells = prefix_sums[1:] - np.repeat(
            prefix_sums[sizes_to_offsets(shard.n_entries)[:-1]], shard.n_entries
        )
        counters = np.zeros(self.stripe_cells, np.uint32)
        np.add.at(counters, cells, (entries & 1).astype(np.uint32) + 1)
        return counters[cells] > 1

    def suspect_windows(self, block: Block) -> BlockEntries:
        """Return the block's distinct window hashes with an estimated count above 1."""
        _, _, hashes = self._suspects(block)
        first_indices, _ = _find_first_occurrences(hashes)
        return BlockEntries.of_records(
            hashes.T[first_indices], hashes[0, first_indices], self.n_shards
        )

    def cut(self, block: Block) -> pa.RecordBatch:
        """Remove the words covered by duplicate windows from the block's documents."""
        words, starts, hashes = self._suspects(block)
        first_indices, is_duplicate = _find_first_occurrences(hashes)
        is_duplicate[first_indices] = block.replies["earlier"]
        coverage_deltas = np.zeros(len(words.strings) + 1, np.int32)
        coverage_deltas[starts[is_duplicate]] += 1
        coverage_deltas[starts[is_duplicate] + self.window_words] -= 1
        is_covered = np.cumsum(coverage_deltas[:-1]) > 0
        retained_offsets = sizes_to_offsets(~is_covered)[words.offsets]
        retained_words = pa.LargeListArray.from_arrays(
            retained_offsets, words.strings.filter(~is_covered)
        )
        return pa.record_batch(
            {
                "doc_id": block.documents["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(retained_offsets),
                "text": pc.binary_join(retained_words, " "),
                "removed": _find_removed_spans(np.flatnonzero(is_covered), words),
            }
        )

    def _windows(self, block: Block) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        words = TokenizedTexts(block.documents["text"])
        starts = words.window_starts(self.window_words)
        hash_halves = [
            window_hashes(words.hashes(seed), self.window_words)[starts]
            for seed in (0, 1)
        ]
        return words, starts, np.stack(hash_halves)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's flattened counter index for each row of the sketch."""
        width = np.uint64(self.n_shards * self.stripe_cells)
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        return ((hashes[0] + rows * hashes[1]) % width + rows * width).view(np.int64)

    def _suspects(self, block: Block) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        words, starts, hashes = self._windows(block)
        cells = self._cells(hashes)
        _, entry_indices = np.unique(cells, return_inverse=True)
        is_candidate = block.replies["repeated"][
            entry_indices.reshape(cells.shape)
        ].all(axis=0)
        return words, starts[is_candidate], hashes[:, is_candidate]


def _find_first_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct 128-bit hash, in hash order, and a duplicate mask."""
    order = np.lexsort(hashes[::-1])
    matches_previous = np.zeros(len(order), bool)
    matches_previous[1:] = (hashes[:, order[1:]] == hashes[:, order[:-1]]).all(axis=0)
    is_duplicate = np.empty_like(matches_previous)
    is_duplicate[order] = matches_previous
    return order[~matches_previous], is_duplicate


def _seen_in_earlier_block(shard: ShardInput) -> np.ndarray:
    return _find_first_occurrences(shard.data.view("<u8").reshape(-1, 2).T)[1]


def _find_removed_spans(
    removed_indices: np.ndarray, words: TokenizedTexts
) -> pa.ListArray:
    """Return the contiguous spans of removed words in each text, relative to its first word."""
    doc_indices = np.searchsorted(words.offsets, removed_indices, side="right") - 1
    boundaries = find_run_boundaries(
        removed_indices - np.arange(len(removed_indices)) + doc_indices
    )
    doc_indices = doc_indices[boundaries[:-1]]
    starts = removed_indices[boundaries[:-1]] - words.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(boundaries)], ["start", "end"]
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(words.offsets)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
