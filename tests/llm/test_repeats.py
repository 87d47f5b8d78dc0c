"""Tests that passage deduplication matches a single-pass sliding-window reference."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from railgauge.llm import queries
from railgauge.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def remove_repeats_brute_force(rows, window_size=20):
    seen, results = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        cleaned_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        runs = itertools.groupby(range(len(words)), removed.__contains__)
        spans = [
            (run[0], run[-1] + 1)
            for is_removed, indices in runs
            if is_removed and (run := list(indices))
        ]
        results.append((doc_id, len(words), len(removed), cleaned_text, spans))
    return results


def collect_cleaned_rows(documents, *args, **options):
    rows = remove_repeats(documents, *args, **options).collect()
    return [(*row[:4], list(map(tuple, row.removed))) for row in rows]


def test_keeps_first_occurrence_and_matches_windows_on_original_text(corpus):
    rows = [
        document(9, "x a b\tc  d y"),
        document(2, "a b c d"),
        document(10, "c d y A b c"),
    ]
    assert_rows_equal(
        collect_cleaned_rows(corpus([*rows, document(11, "z z z z z")]), 3),
        [
            (2, 4, 0, "a b c d", []),
            (9, 6, 4, "x y", [(1, 5)]),
            (10, 6, 3, "A b c", [(0, 3)]),
            (11, 5, 4, "z", [(1, 5)]),
        ],
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 2000, "shard_words": 500, "depth": 3},
        {"block_bytes": 2000, "shard_words": 500, "depth": 1, "cells_per_word": 0.01},
    ],
)
def test_result_is_independent_of_sketch_size(corpus, options):
    rng = random.Random(0)
    passages = [
        generate_text(seed, length)
        for seed, length in enumerate([19, 20, 21, 60, 5, 10])
    ]
    texts = [
        " ".join(
            rng.choice([*passages, generate_text(100 + 4 * n + k, 9)])
            for k in range(n % 5)
        )
        for n in range(200)
    ]
    texts += [generate_text(7, 70)] * 100 + [" ".join(rng.choices("ab", k=3000))]
    rng.shuffle(texts)
    assert_rows_equal(
        collect_cleaned_rows(corpus(make_documents(texts)), **options),
        remove_repeats_brute_force(make_documents(texts)),
    )


def test_treats_edge_case_rows_as_separate_documents(odd):
    assert_rows_equal(
        collect_cleaned_rows(odd), remove_repeats_brute_force(EDGE_CASE_DOCUMENTS)
    )


@pytest.mark.parametrize(
    "rows", [[], [document(1, None)], make_documents(["too short"] * 2)]
)
def test_removes_nothing_when_corpus_has_no_full_window(corpus, rows):
    assert_rows_equal(
        collect_cleaned_rows(corpus(rows)), remove_repeats_brute_force(rows)
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    rows = remove_repeats_brute_force(sample_texts.items())
    expected = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)
