"""Tests that quality scores match brute-force k-NN voting and generalize to held-out labels."""

from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railgauge.llm import queries
from railgauge.llm.quality import fit_quality_model, keep_quality, score_quality
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, generate_text
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.get_quality_model(spark, sample_dir)


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return queries.quality_scores(spark, sample_dir).collect()


def test_predicts_held_out_labels(spark, sample_dir, scores):
    labels = dict(
        queries.read(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    for label in (0, 1):
        rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in rows]) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path, scores):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores
    )


def test_score_matches_weighted_nearest_neighbor_vote(model, scores, sample_texts):
    for row in scores[::10]:
        similarities = (
            model.examples @ model.embed(pa.array([sample_texts[row.doc_id]]))[0]
        )
        neighbor_mask = similarities >= max(sorted(similarities)[-15], 1e-9)
        expected = np.average(
            model.labels[neighbor_mask], weights=similarities[neighbor_mask] ** 32
        )
        assert row.score == pytest.approx(expected)


def test_end_of_long_text_affects_score(corpus, model, scores, sample_texts):
    clean_text = next(sample_texts[row.doc_id] for row in scores if row.score == 1)
    # Append synthetic low-quality text.
    noisy_text = (
        clean_text
        + " "
        + " ".join(f"{word.upper()}!!" for word in clean_text.split() * 20)
    )
    filtered_df = keep_quality(corpus(make_documents([clean_text, noisy_text])), model)
    assert_rows_equal(filtered_df.select("doc_id"), [(0,)])


def test_scoring_handles_edge_case_rows_and_labels(odd, frame):
    labels = [(1, 0), (4, 0), (4, 1), (5, 1), (11, 1), (2, None), (None, 1), (999, 0)]
    model = fit_quality_model(odd, frame(LABELS_SCHEMA, labels))
    assert model.labels.tolist() == [0, 0.5, 1, 1]
    scored_df = score_quality(odd, model)
    rows = scored_df.collect()
    assert scored_df.columns == odd.columns and len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 < row.score <= 1 if (row.text or "").strip() else row.score == 0
        for row in rows
    )
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_fit_respects_max_examples_and_accepts_empty_input(corpus, frame):
    documents_df = corpus(
        make_documents([generate_text(seed, 20) for seed in range(30)])
    )
    labels_df = frame(LABELS_SCHEMA, [(n, n % 2) for n in range(30)])
    assert len(fit_quality_model(documents_df, labels_df, max_examples=7).examples) == 7
    empty_model = fit_quality_model(corpus([]), frame(LABELS_SCHEMA, []))
    assert_rows_equal(
        score_quality(documents_df, empty_model).select("score").distinct(), [(0.5,)]
    )
    assert_rows_equal(score_quality(corpus([]), empty_model), [])
