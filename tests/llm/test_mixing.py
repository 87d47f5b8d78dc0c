"""Test that source mixing meets its targets with whole documents and representative shards."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from railgauge.llm import mixing, queries
from railgauge.llm.mixing import MixConfig, build_mix_report, mix_sources, split_quotas
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, split_words
from tests.support import assert_rows_equal, get_query_plan

SOURCES = ["hot"] * 6 + ["mid"] * 3 + [None]
ROWS = [document(n, "w " * (1 + n * 7 % 40), SOURCES[n % 10]) for n in range(3000)]
RECIPE = MixConfig({"hot": 1, "mid": 2, None: 5}, shard_words=5000)


@pytest.mark.parametrize(
    "weights, sizes, targets",
    [
        ([1, 3], [50, 50], [25, 75]),
        ([1, 2, 3], [89, 10, 1], [67, 30, 3]),
        ([1, 1, 1], [84, 15, 1], [52, 45, 3]),
        ([0, 1, 1], [90, 10, 0], [0, 30, 0]),
    ],
)
def test_source_shortfall_is_redistributed_by_weight(weights, sizes, targets):
    assert MixConfig(lambda _: weights).targets(
        dict(enumerate(sizes))
    ) == pytest.approx(targets)


def test_split_quotas_allocates_exactly_without_overlap():
    quotas = np.array([1000, 0, 1, 333, 70])
    offsets, counts = map(
        np.array, zip(*[split_quotas(quotas, n, 13, 0) for n in range(13)])
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert set(counts.sum(axis=1)) == {108}


def test_shard_allocation_has_hypergeometric_mean_and_variance():
    samples = [
        split_quotas(np.array([300, 700]), 2, 5, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(60, abs=0.5)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_meets_targets_with_even_repetition_and_well_mixed_shards(corpus):
    mixed = mix_sources(corpus(ROWS), RECIPE).collect()
    report = build_mix_report(corpus(ROWS[::-1]).repartition(5), RECIPE).collect()
    placements = [
        (*placement, row.doc_id) for row in report for placement in row.places
    ]
    assert_rows_equal(
        [(row.shard, row.position, row.document.doc_id) for row in mixed], placements
    )

    for source, repeat_counts in {"hot": {0, 1}, "mid": {1, 2}, None: {3}}.items():
        source_rows = [row for row in report if ROWS[row.doc_id][3] == source]
        assert {row.taken / row.size for row in source_rows} == repeat_counts
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=5
        )
    shard_sizes = Counter(row.shard for row in mixed)
    assert len(shard_sizes) == 13
    for shard, size in shard_sizes.items():
        shard_rows = sorted(row for row in mixed if row.shard == shard)
        assert [row.position for row in shard_rows] == list(range(size))
        assert {row.document.source for row in shard_rows[:40]} == set(SOURCES)


def test_heavily_duplicated_row_is_distributed_across_all_shards(corpus):
    rows = ROWS + [document(None, "w " * 20, "hot")] * 1500
    mixed = mix_sources(corpus(rows), RECIPE).collect()
    report = build_mix_report(corpus(rows[::-1]).repartition(5), RECIPE).collect()
    placements = [
        (*placement, row.doc_id) for row in report for placement in row.places
    ]
    assert_rows_equal(
        [(row.shard, row.position, row.document.doc_id) for row in mixed], placements
    )
    assert len(report) == len(rows)

    source_rows = [
        row for row in report if row.doc_id is None or ROWS[row.doc_id][3] == "hot"
    ]
    assert sum(row.taken for row in source_rows) == pytest.approx(
        source_rows[0].target, abs=5
    )
    shards_with_duplicates = {row.shard for row in mixed if row.document.doc_id is None}
    assert shards_with_duplicates == {row.shard for row in mixed}


def test_sampled_blocks_are_not_broadcast(corpus):
    # The number of sampled blocks grows with the corpus, so a broadcast join would not scale.
    plan = get_query_plan(mix_sources(corpus(ROWS), RECIPE), "simple")
    assert re.search(r"SortMergeJoin \[number.*block", plan)


def test_different_seeds_sample_different_documents(corpus):
    def sample_doc_ids(seed):
        mixed_df = mix_sources(
            corpus(ROWS), MixConfig({"hot": 1}, share=0.1, seed=seed)
        )
        return {row.document.doc_id for row in mixed_df.collect()}

    assert len(sample_doc_ids(1) & sample_doc_ids(2)) < 100


def test_mix_and_report_include_every_edge_case_row(odd):
    config = MixConfig(queries.rotating_weights, share=3)
    doc_sizes = [(row[0], len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS]
    report_df = build_mix_report(odd, config).select("doc_id", "size", "taken")
    assert_rows_equal(
        report_df, [(doc_id, size, 3 * size) for doc_id, size in doc_sizes]
    )
    assert_rows_equal(mix_sources(odd, config).select("document.*"), odd.collect() * 3)


def test_corpus_without_words_returns_empty_mix(corpus):
    assert_rows_equal(mix_sources(corpus([]), RECIPE), [])
    assert_rows_equal(
        build_mix_report(corpus([document(1, None)]), RECIPE), [(1, 0, 0, 0.0, 0, [])]
    )


def test_rejects_negative_weights_and_too_many_sources(corpus, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"hot": -1}).targets({"hot": 1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        mix_sources(corpus(ROWS), RECIPE)


def test_meets_targets_on_sample_data(spark, sample_dir):
    report_df = queries.source_mix(spark, sample_dir).join(
        queries.read(spark, sample_dir), "doc_id"
    )
    source_totals = (
        report_df.groupBy("source", "source_size", "target")
        .sum("size", "taken")
        .collect()
    )
    base_target = min(row.target for row in source_totals)
    for index, (_, source_size, target, size, sampled_size) in enumerate(
        sorted(source_totals)
    ):
        assert size == source_size
        assert target == pytest.approx(min(base_target * (index % 3 + 1), 3 * size))
        assert sampled_size == pytest.approx(target, rel=0.01)
