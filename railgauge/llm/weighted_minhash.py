"""Weighted MinHash signatures and exact weighted Jaccard similarity for shingle sets."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railgauge.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from railgauge.llm.hashing import TokenizedTexts, splitmix64, window_hashes

# A distinct shingle in a text: its hash, term frequency and per-occurrence weight (IDF).
TERM_DTYPE = np.dtype([("shingle", "<u8"), ("count", "<u4"), ("idf", "<u2")])

_TABLE_BITS = 10
_TERM_BATCH_SIZE = 384
_COLUMN_BATCH_SIZE = 1024


class _Variates(NamedTuple):
    """Per-sample random variate tables, each row-indexed by different bits of a shingle's hash."""

    step: np.ndarray
    log_scale: np.ndarray
    phase: np.ndarray


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each text's shingles of ``width`` lowercased words. Shorter texts yield one shingle."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    lengths = np.maximum(words.counts, width)
    starts = sizes_to_offsets(lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    sizes = lengths - width + 1
    hashes = window_hashes(padded, width)[concat_ranges(starts[:-1], sizes)]
    return RaggedArray.from_sizes(splitmix64(hashes), sizes)


def tfidf_weights(terms: np.ndarray) -> np.ndarray:
    """Return the TF-IDF weight of each term."""
    return terms["count"].astype(np.int64) * terms["idf"]


def consistent_weighted_samples(
    terms: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Return hashes whose collision probability is the term sets' weighted Jaccard similarity.

    Implements Ioffe's improved consistent weighted sampling (2010). Each sample combines the
    minimum-cost shingle with its log weight, quantized on a random grid.
    """
    tables = _generate_variates(n_samples, seed)
    columns = np.arange(n_samples)
    min_costs = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.uint64)
    hashes = terms["shingle"].astype(np.int64)
    log_weights = np.log(tfidf_weights(terms), dtype="f4")
    rows = (
        hashes >> _TABLE_BITS * np.arange(len(tables))[:, None] & (1 << _TABLE_BITS) - 1
    )
    for start in range(0, len(terms), _TERM_BATCH_SIZE):
        batch = slice(start, start + _TERM_BATCH_SIZE)
        step, log_scale, phase = (
            t.take(idx[batch], axis=0) for t, idx in zip(tables, rows)
        )
        quantized = log_weights[batch, None] / step
        np.floor(np.add(quantized, phase, out=quantized), out=quantized)
        # Compute cost = log_scale - step * (quantized - phase + 1) in place.
        costs = np.subtract(phase, quantized, out=phase)
        costs -= 1
        costs *= step
        costs += log_scale
        min_indices = costs.argmin(axis=0)
        batch_min_costs = costs[min_indices, columns]
        candidates = hashes[start + min_indices] + quantized[
            min_indices, columns
        ].astype(np.int64)
        samples = np.where(
            batch_min_costs < min_costs, candidates.view(np.uint64), samples
        )
        min_costs = np.minimum(min_costs, batch_min_costs)
    return splitmix64(splitmix64(samples) + columns.astype(np.uint64))


def pairwise_weighted_jaccard(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the weighted Jaccard similarity of every pair of ``left`` and ``right`` term sets.

    The n-th occurrence of a shingle is treated as a distinct element. The sum of minimum weights
    then becomes a sum over common elements, which can be computed as a matrix product.
    """
    sides = [_expand_occurrences(sets) for sets in (left, right)]
    elements = [side[0][find_run_boundaries(side[0])[:-1]] for side in sides]
    common = np.intersect1d(*elements, assume_unique=True)
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        columns = common[start : start + _COLUMN_BATCH_SIZE]
        lhs = _to_dense_matrix(sides[0], len(left), columns)
        rhs = _to_dense_matrix(sides[1], len(right), columns)
        overlap += lhs @ np.sign(rhs).T
    totals = [np.bincount(set_indices, weights) for _, set_indices, weights in sides]
    return overlap / (totals[0][:, None] + totals[1] - overlap)


@lru_cache(maxsize=1)
def _generate_variates(n_samples: int, seed: int) -> _Variates:
    rng = np.random.default_rng(seed)
    shape = (1 << _TABLE_BITS, n_samples)
    step, scale = rng.standard_gamma(2, (2, *shape), np.float32)
    return _Variates(step, np.log(scale), rng.random(shape, np.float32))


def _expand_occurrences(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one element per occurrence in ascending order, each with its set index and weight."""
    terms = sets.values
    counts = sets.values["count"].astype(np.int64)
    elements = np.repeat(terms["shingle"], counts) + concat_ranges(0, counts).view(
        np.uint64
    )
    order = np.argsort(elements)
    return (
        elements[order],
        sets.owners.repeat(counts)[order],
        terms["idf"].repeat(counts)[order],
    )


def _to_dense_matrix(
    occurrences: tuple[np.ndarray, ...], n_sets: int, columns: np.ndarray
) -> np.ndarray:
    start = np.searchsorted(occurrences[0], columns[0])
    end = np.searchsorted(occurrences[0], columns[-1], side="right")
    elements, set_indices, weights = (values[start:end] for values in occurrences)
    column_indices = np.searchsorted(columns, elements)
    is_match = columns[column_indices] == elements
    matrix = np.zeros((n_sets, len(columns)))
    matrix[set_indices[is_match], column_indices[is_match]] = weights[is_match]
    return matrix
