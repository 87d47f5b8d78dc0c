"""Test that per-word BPE encoding and decoding exactly match the reference tokenizer."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest

from railgauge.llm import bpe, queries
from railgauge.llm import vocabulary as vocabulary_module
from railgauge.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, packed, generate_text
from tests.support import assert_rows_equal

# Fragments that exercise edge cases at pre-tokenization boundaries.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u180e\u2003\u200b\u2028\u202f\u205f\u3000\ufeff.,'!7é日🙂",
    *[
        "  ",
        "\n\n",
        "...",
        "'s",
        "'ll",
        "the",
        "Word",
        "x\u0301",
        "\U0001e4d0",
        "<|endoftext|>",
    ],
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40))
    for seed in range(3000)
]


@pytest.mark.parametrize("broadcast_words", [0, 40, 1 << 19])
def test_token_ids_match_tokenizer_for_any_broadcast_size(
    corpus, vocabulary, ids_of, broadcast_words
):
    encoded_df = bpe.encode(
        corpus(make_documents(EDGE_CASE_TEXTS)), vocabulary, broadcast_words
    )
    expected = [
        (doc_id, packed(ids_of(text)), text)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows_equal(bpe.decode(encoded_df, vocabulary), expected)


def test_encode_texts_matches_tokenizer_when_cache_overflows(
    vocabulary, ids_of, monkeypatch
):
    monkeypatch.setattr(vocabulary_module, "_CACHED_WORDS", 100)
    for texts in (
        EDGE_CASE_TEXTS,
        [generate_text(1, 500)],
        EDGE_CASE_TEXTS[::-1],
        [""],
        [],
    ):
        encoded = vocabulary.encode_texts(pa.array(texts, pa.string()))
        assert [token_ids.tolist() for token_ids in encoded] == list(map(ids_of, texts))


def test_edge_case_rows_are_encoded_independently(odd, vocabulary, ids_of):
    decoded_df = bpe.decode(
        bpe.encode(odd, vocabulary, broadcast_words=1000), vocabulary
    )
    assert_rows_equal(
        decoded_df,
        [(row[0], packed(ids_of(row[1])), row[1] or "") for row in EDGE_CASE_DOCUMENTS],
    )


def test_empty_input_returns_no_rows(corpus):
    assert_rows_equal(queries.round_trip(corpus([])), [])


def test_decode_matches_tokenizer_for_arbitrary_ids(frame, vocabulary, tokenizer):
    rng = random.Random(0)
    sequences = [rng.choices(range(300), k=30) for _ in range(100)] + [
        [50256, 99999, 64],
        [],
    ]
    sequences.append(list(range(50257)))
    encoded_df = frame(
        "doc_id long, ids binary", [*enumerate(map(packed, sequences)), (None, None)]
    )
    expected = enumerate(
        tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in sequences
    )
    decoded_df = bpe.decode(encoded_df, vocabulary).select("doc_id", "text")
    assert_rows_equal(decoded_df, [*expected, (None, "")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_sample_data_digests_match_tokenizer(spark, sample_dir, sample_texts, ids_of):
    def compute_digests(text):
        token_ids = ids_of(text)
        return len(token_ids), *(
            hashlib.sha256(b).hexdigest() for b in (packed(token_ids), text.encode())
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)
