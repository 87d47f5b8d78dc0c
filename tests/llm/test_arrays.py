"""Test the array helpers against pure-Python reference implementations."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from railgauge.llm.arrays import (
    RaggedArray,
    from_varints,
    slice_batches,
    to_varints,
    rebatch_by_key,
)
from railgauge.llm.hashing import TokenizedTexts, window_hashes
from tests.llm.corpus import split_words

SHAPES = list(itertools.product(range(30), range(30), "\0bé"))

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(st.text("ab é\u00a0\t\n\x0b\x1c", max_size=30), max_size=8)


@hypothesis_settings
@given(st.lists(st.integers(0, 2**62)))
def test_varints_round_trip(numbers):
    assert (
        from_varints(to_varints(np.array(numbers, np.int64)).values).tolist() == numbers
    )


def test_small_varints_use_one_byte():
    encoded = to_varints(np.array([0, 127, 128, 300]))
    assert [row.tolist() for row in encoded] == [[0], [127], [128, 1], [172, 2]]


def test_ragged_array_take_and_merge_on_sliced_column():
    ragged_array = RaggedArray.from_binary(
        pa.array([b"skip", b"ab", b"", b"cde"]).slice(1)
    )
    merged = ragged_array.take(np.array([2, 1, 0, 0])).merged(np.array([0, 0, 3, 4]))
    assert merged.to_binary().to_pylist() == [b"", b"cdeab", b"ab"]


@hypothesis_settings
@given(texts_strategy, st.integers(1, 100))
def test_slice_batches_preserves_rows_and_order(texts, slice_size):
    batches = slice_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], "text", slice_size
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


@hypothesis_settings
@given(st.lists(st.integers(0, 4)).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    key_chunks = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(key_chunks, []) == keys and sum(
        len(set(chunk)) for chunk in key_chunks
    ) == len(set(keys))


@hypothesis_settings
@given(texts_strategy)
def test_words_are_split_only_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts(pa.array(["skip", *texts]).slice(1))
    assert tokenized.strings.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]


@hypothesis_settings
@given(st.lists(st.sampled_from("ab"), max_size=200), st.integers(1, 25))
def test_window_hashes_match_iff_words_match(words, window_size):
    windows = [
        tuple(words[n : n + window_size]) for n in range(len(words) - window_size + 1)
    ]
    hashes = window_hashes(
        TokenizedTexts(pa.array([" ".join(words)])).hashes(), window_size
    ).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_word_hash_depends_on_every_byte_and_ignores_context():
    words = [
        f"{'a' * prefix_len}{char}{'a' * suffix_len}"
        for prefix_len, suffix_len, char in SHAPES
    ]
    hashes = [
        TokenizedTexts(pa.array([" ".join(words + words[::-1])])).hashes(seed)
        for seed in (0, 1)
    ]
    assert (hashes[0] == hashes[0][::-1]).all()
    assert len(np.unique(hashes)) == 2 * len(words)
