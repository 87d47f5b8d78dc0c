"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from railgauge.llm import queries
from railgauge.llm.arrays import RaggedArray
from railgauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from railgauge.llm.weighted_minhash import (
    TERM_DTYPE,
    consistent_weighted_samples,
    pairwise_weighted_jaccard,
)
from tests.llm.corpus import (
    replace_random_words,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def cluster_brute_force(texts):
    """Cluster by all-pairs weighted Jaccard and return (ID, min ID in cluster, cluster size)."""
    counts = {}
    for text in set(texts.values()):
        words = split_words(text.lower())
        counts[text] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for tf in counts.values() for shingle in tf)
    idf = {
        shingle: 255
        + round(255 * math.log1p(len(counts) / n) / math.log1p(len(counts)))
        for shingle, n in doc_freqs.items()
    }
    total_weights = {
        text: sum(n * idf[s] for s, n in tf.items()) for text, tf in counts.items()
    }
    shared = {text: {s for s in tf if doc_freqs[s] > 1} for text, tf in counts.items()}
    clusters = {text: {text} for text in counts}
    for a, b in itertools.combinations(counts, 2):
        overlap = sum(
            min(counts[a][s], counts[b][s]) * idf[s] for s in shared[a] & shared[b]
        )
        if overlap / (total_weights[a] + total_weights[b] - overlap) >= 0.8:
            merged_cluster = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    member_ids = {
        text: [n for n in texts if texts[n] in cluster]
        for text, cluster in clusters.items()
    }
    return [
        (doc_id, min(member_ids[text]), len(member_ids[text]))
        for doc_id, text in texts.items()
    ]


def random_terms(seed, shingles):
    rng = np.random.default_rng(seed)
    terms = np.zeros(len(shingles), TERM_DTYPE)
    terms["shingle"], terms["count"] = shingles, rng.integers(1, 6, len(shingles))
    terms["idf"] = 256 + shingles % 255
    return terms


@pytest.mark.parametrize("size", [3, 60, 3000])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    errors = []
    for seed in range(12):
        shingles = np.random.default_rng(seed).integers(
            0, 2**64, size + size // 3, np.uint64
        )
        left, right = random_terms(seed, shingles[:size]), random_terms(
            99 - seed, shingles[-size:]
        )
        a, b = (
            Counter({s: n * w for s, n, w in terms.tolist()}) for terms in (left, right)
        )
        exact = (a & b).total() / (a | b).total()
        doc_terms = RaggedArray.from_sizes(np.concatenate([left, right]), [size, size])
        assert pairwise_weighted_jaccard(doc_terms, doc_terms).tolist() == [
            [1.0, exact],
            [exact, 1.0],
        ]
        samples = [
            consistent_weighted_samples(terms, 500, seed=0) for terms in (left, right)
        ]
        errors.append(np.mean(samples[0] == samples[1]) - exact)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.04


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(),
        SimilarityConfig(block_bytes=9000, shard_shingles=4000, tile_shingles=2000),
    ],
)
def test_clusters_match_brute_force_near_threshold(corpus, likeness):
    original = generate_text(1, 200)
    passage = generate_text(2, 120)
    chain_words = generate_text(3, 700).split()
    texts = [original] * 150
    texts += [replace_random_words(original, seed, 1 + seed % 7) for seed in range(60)]
    # Variants of a text that is not in the corpus; few pairs reach the similarity threshold.
    texts += [
        replace_random_words(generate_text(4, 200), 100 + seed, 2 + seed % 2)
        for seed in range(40)
    ]
    # Overlapping windows form a transitive chain; the first and last do not overlap.
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 16)]
    # A common passage puts these pairs in shared LSH buckets, but texts match only within a pair.
    texts += [f"{passage} {generate_text(200 + n // 2, 40)} end{n}" for n in range(40)]
    texts += [
        "again " * 100,
        "again " * 110,
        "again " * 300,
        "Two  words",
        "two words",
        "two",
    ]
    clusters_df = find_near_duplicate_clusters(corpus(make_documents(texts)), likeness)
    assert_rows_equal(clusters_df, cluster_brute_force(dict(enumerate(texts))))


def test_clusters_near_duplicates_dissimilar_to_every_centre(corpus):
    passage = generate_text(1, 300)
    texts = [
        f"{passage} {generate_text(10 + n // 2, 70)} end{n}" for n in range(60)
    ] + [passage]
    single_sample_config = SimilarityConfig(bands=1, band_samples=1, tile_shingles=3000)
    clusters = find_near_duplicate_clusters(
        corpus(make_documents(texts)), single_sample_config
    ).collect()
    assert Counter(row.class_size for row in clusters) == {2: 60, 1: 1}


def test_assigns_cluster_to_every_edge_case_row(odd):
    blank_rows = [(doc_id, 1, 4) for doc_id in (1, 2, 3, None)]
    singletons = [
        (doc_id, doc_id, 1) for doc_id in (4, 5, 11, None, None, -(2**63), 2**63 - 1)
    ]
    assert_rows_equal(
        find_near_duplicate_clusters(odd),
        [*blank_rows, *singletons, (5, 5, 2), (5, 5, 2)],
    )


def test_deduplication_keeps_one_complete_row_per_cluster(odd):
    rows_by_key = {(row.doc_id, row.text): row for row in odd.collect()}
    expected = [
        row
        for (doc_id, text), row in rows_by_key.items()
        if doc_id == 1 or (text or "").strip()
    ]
    assert_rows_equal(drop_near_duplicates(odd), expected)


def test_empty_input_returns_no_rows(corpus):
    assert_rows_equal(find_near_duplicate_clusters(corpus([])), [])


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir), cluster_brute_force(sample_texts)
    )
