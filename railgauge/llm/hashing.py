"""Vectorized tokenization and word n-gram hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from railgauge.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    to_contiguous_array,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """Texts split on whitespace into one flat word array. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        tokens = pc.ascii_split_whitespace(to_contiguous_array(texts))
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        self.strings: pa.StringArray = (
            tokens.values if non_empty.all() else tokens.values.filter(non_empty)
        )
        self.offsets: np.ndarray = sizes_to_offsets(non_empty)[
            tokens.offsets.to_numpy()
        ]
        self.counts: np.ndarray = np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing hashes of its 8-byte chunks."""
        words = RaggedArray.from_binary(self.strings)
        padded = np.concatenate([words.values, np.zeros(8, np.uint8)])
        sliding_view = np.ndarray(len(words.values), "<u8", padded, strides=1)
        salt = np.uint64(xxhash.xxh3_64_intdigest(b"", seed=seed) | 1)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return splitmix64(chunks + remaining_bytes.view(np.uint64) * salt)

        starts, sizes = words.offsets[:-1], words.sizes
        hashes = hash_chunks(starts, sizes)
        long_indices = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_chunks)
        byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                starts[word_indices] + byte_offsets, sizes[word_indices] - byte_offsets
            ),
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes along the last axis by recursive doubling."""
    if width == 1:
        return hashes
    head_width = width - 1 if width % 2 else width // 2
    head = window_hashes(hashes, head_width)
    tail = (hashes if width % 2 else head)[..., head_width:]
    multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"", seed=width) | 3)
    return head[..., : tail.shape[-1]] * multiplier + tail


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
