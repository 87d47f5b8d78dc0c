"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from railgauge.llm.vocabulary import DEFAULT_TOKENIZER_FILE, Vocabulary
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that creates a documents DataFrame with three partitions."""
    return lambda rows: frame(DOCUMENTS_SCHEMA, rows).repartition(3)


@pytest.fixture(scope="session")
def odd(corpus):
    """Edge cases: nulls, empty and very long texts, duplicate rows and IDs, column name clashes."""
    return with_conflicting_columns(corpus(EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    return dict(sorted(rows))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text to token IDs with the reference tokenizer."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
