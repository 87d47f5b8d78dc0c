"""Test the corpus pipeline stage by stage and end to end."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from railgauge.llm import queries
from railgauge.llm.runtime import prepare_session
from railgauge.session import materialize, get_shared_folder
from railgauge.sources.files import StoragePath
from tests.llm.corpus import packed, split_words
from tests.support import assert_rows_equal, settings


@pytest.fixture(autouse=True)
def key(spark):
    with settings(spark, {queries.PSEUDONYM_KEY_CONF: "a key made up for the test"}):
        yield


def run_stages_separately(spark, documents_df, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        assert (
            name == "tokenize"
            or documents_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        )
        results.append(documents_df.collect())
    return results


def test_pipeline_cleans_mixes_and_tokenizes_sample_data(
    spark, sample_dir, sample_texts, ids_of
):
    documents_df = queries.read(spark, sample_dir)
    filtered, deduplicated, pseudonymized, mixed, tokenized = run_stages_separately(
        spark, documents_df, sample_dir
    )

    retained_ids = {row.doc_id for row in filtered}
    labels = queries.read(spark, sample_dir, "labels").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) > 0.97 * len(labels)
    texts = {row.text for row in deduplicated}
    assert (
        0.95 * len({row.text for row in filtered})
        < len(texts)
        == len(deduplicated)
        < len(filtered)
    )
    assert {row.doc_id for row in pseudonymized} == {row.doc_id for row in deduplicated}
    emails = set(re.findall(r"\S+@\S+", " ".join(texts)))
    assert emails and not emails & {
        word for row in pseudonymized for word in row.text.split()
    }
    assert set(mixed) < set(pseudonymized) and len(set(mixed)) < len(mixed)
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (pseudonymized, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.01)
    expected = [(row.doc_id, packed(ids_of(row.text))) for row in mixed]
    assert_rows_equal([(row.doc_id, row.ids) for row in tokenized], expected)

    scratch_dir = (
        StoragePath.of(spark, get_shared_folder(prepare_session(spark))) / "railgauge"
    )
    existing_entries = set(scratch_dir.names())
    assert_rows_equal(corpus_pipeline.run(spark, sample_dir), tokenized)
    assert (
        len(set(scratch_dir.names()) - existing_entries) == 1
    ), "only the result may be left behind"


def test_cli_requires_pseudonym_key_and_new_output_dir(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:3])
    base_args = ["--source", sample_dir, "--output"]
    output_dir = str(tmp_path / "tokens")
    corpus_pipeline.main([*base_args, output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([*base_args, output_dir])
    with settings(spark, {queries.PSEUDONYM_KEY_CONF: ""}), pytest.raises(SystemExit):
        corpus_pipeline.main([*base_args, str(tmp_path / "unprotected")])
    assert [path.name for path in tmp_path.iterdir()] == ["tokens"]
    assert (
        spark.read.parquet(output_dir).count()
        == queries.read(spark, sample_dir).count()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, odd, corpus, name, stage
):
    result_df, empty_df = (
        materialize(stage(spark, df, sample_dir)) for df in (odd, corpus([]))
    )
    assert result_df.count() > 0 and empty_df.count() == 0
    assert result_df.dtypes == empty_df.dtypes
    assert name == "tokenize" or result_df.dtypes == corpus([]).dtypes
