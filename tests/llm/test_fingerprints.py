"""Test that MinHash fingerprints match a reference and give unbiased Jaccard estimates."""

from __future__ import annotations

import itertools
import re
import statistics
import struct

import pytest
import xxhash

from railgauge.llm.fingerprints import Fingerprinter, fingerprint_to_hex
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, get_query_plan


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def compute_reference_fingerprint(text):
    """Compute the fingerprint in pure Python, using the default parameters."""
    pack_long = struct.Struct("<q").pack
    pack_int = struct.Struct("<i").pack
    word_hashes = [
        pack_long(spark_hash(word.lower().encode())) for word in split_words(text)
    ]
    bins = {}
    for start in range(max(len(word_hashes) - 4, 1)):
        shingle_hash = spark_hash(*word_hashes[start : start + 5])
        bin_index = (shingle_hash >> 56) + 128
        bins[bin_index] = min(shingle_hash, bins.get(bin_index, shingle_hash))
    packed_bits = 0
    for bin_index in range(256):
        seed = spark_hash(pack_int(bin_index)) % 2**64 >> 24
        probes = (probe % 256 for probe in itertools.count(seed, seed >> 16 | 1))
        source_bin = next(
            probe for probe in itertools.chain([bin_index], probes) if probe in bins
        )
        packed_bits |= (
            spark_hash(pack_long(bins[source_bin]), pack_int(bin_index)) & 15
        ) << 4 * bin_index
    return list(struct.unpack("<16q", packed_bits.to_bytes(128, "little")))


def jaccard(left_text, right_text):
    left, right = (
        {*zip(*[text.split()[n:] for n in range(5)])}
        for text in (left_text, right_text)
    )
    return len(left & right) / len(left | right)


def estimate_similarities(frame, fingerprinter, pairs):
    pairs_df = frame("one string, other string", pairs)
    pairs_df = pairs_df.select(
        *[fingerprinter.of_text(name).alias(name) for name in pairs_df.columns]
    )
    return [
        value
        for (value,) in pairs_df.select(
            fingerprinter.resemblance("one", "other")
        ).collect()
    ]


def test_edge_case_fingerprints_match_reference(odd):
    expected = [
        (row[0], compute_reference_fingerprint(row[1])) for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(Fingerprinter().of_documents(odd), expected)


@pytest.mark.parametrize("bits, n_words", [(4, 30), (4, 1500), (1, 200), (8, 200)])
def test_estimates_are_accurate_and_unbiased_for_sparse_and_dense_bins(
    frame, bits, n_words
):
    texts = [generate_text(seed, n_words) for seed in range(60)]
    pairs = [
        (t, replace_random_words(t, seed, (1 + seed % 3) * n_words // 30))
        for seed, t in enumerate(texts)
    ]
    estimates = estimate_similarities(frame, Fingerprinter(bits=bits), pairs)
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimates, pairs, strict=True)
    ]
    assert abs(statistics.mean(errors)) < 0.02 and statistics.stdev(errors) < 0.08


def test_similarity_is_one_for_equivalent_texts_and_low_for_distinct_short_texts(frame):
    equivalent_pairs = [
        ("A  b\nc", "a b c"),
        (None, " "),
        (generate_text(1, 99), generate_text(1, 99)),
    ]
    distinct_pairs = [(f"word{n}", f"other{n}") for n in range(100)] + [
        ("", "a"),
        ("a b", "b a"),
    ]
    estimates = estimate_similarities(
        frame, Fingerprinter(), equivalent_pairs + distinct_pairs
    )
    assert (
        estimates[:3] == [1.0] * 3
        and 0 <= min(estimates[3:])
        and max(estimates[3:]) < 0.1
    )


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir, corpus):
    result_df = Fingerprinter().of_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result_df))
    assert re.fullmatch(
        "[0-9a-f]{256}", result_df.select(fingerprint_to_hex("fingerprint")).first()[0]
    )
    assert_rows_equal(Fingerprinter().of_documents(corpus([])), [])


@pytest.mark.parametrize("sizes", [{"bins": 100}, {"bits": 3}, {"shingle_words": 0}])
def test_rejects_invalid_size_parameters(sizes):
    with pytest.raises(ValueError):
        Fingerprinter(**sizes)
