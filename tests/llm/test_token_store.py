"""Round-trip tests for token files, covering full scans and single-document lookups."""

from __future__ import annotations

import json
import zlib
from itertools import accumulate

import pytest
import zstandard

from railgauge.llm import queries
from railgauge.llm.token_store import fetch_tokens, read_tokens, write_tokens
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, packed, generate_text
from tests.support import assert_rows_equal, settings

EOS_TOKEN_ID = 2
SHORT_TEXTS = [generate_text(seed, 20) for seed in range(2000)]


@pytest.fixture
def folder(tmp_path, corpus, vocabulary):
    write_tokens(
        corpus(make_documents(SHORT_TEXTS)), str(tmp_path), vocabulary, EOS_TOKEN_ID
    )
    return tmp_path


def test_writes_all_edge_case_rows_in_id_order(
    spark, odd, tmp_path, vocabulary, ids_of
):
    write_tokens(odd, str(tmp_path), vocabulary, EOS_TOKEN_ID)
    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (row[0], packed([*ids_of(row[1]), EOS_TOKEN_ID])) for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in rows], expected)
    expected_doc_ids = [-(2**63), 1, 2, 3, 4, 5, 5, 5, 11, 2**63 - 1, None, None, None]
    assert [row.doc_id for row in rows] == expected_doc_ids
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert (
        len(fetch_tokens(str(tmp_path), 5)) == 3
        and fetch_tokens(str(tmp_path), 0) == []
    )


def test_empty_input_writes_empty_store(spark, corpus, tmp_path, vocabulary):
    write_tokens(corpus([]), str(tmp_path), vocabulary, EOS_TOKEN_ID)
    assert_rows_equal(read_tokens(spark, str(tmp_path)), [])


def test_dictionary_compression_reduces_size_and_allows_random_access(folder, ids_of):
    assert [ids.tolist() for ids in fetch_tokens(str(folder), 77)] == [
        [*ids_of(SHORT_TEXTS[77]), EOS_TOKEN_ID]
    ]
    size_without_dict = sum(
        len(zstandard.compress(packed([*ids_of(t), EOS_TOKEN_ID], "H")))
        for t in SHORT_TEXTS
    )
    assert (
        sum(shard.stat().st_size for shard in folder.glob("*.tokens"))
        < size_without_dict
    )


def test_ignores_orphaned_shard_from_failed_task_attempt(spark, folder):
    shard = next(folder.glob("*.tokens"))
    (folder / "shard-000000-lost.tokens").write_bytes(shard.read_bytes()[:100])
    assert read_tokens(spark, str(folder)).count() == len(SHORT_TEXTS)


def test_detects_corrupt_frame_and_dictionary_mismatch(folder):
    shard = (
        folder / json.loads((folder / "manifest.json").read_text())["shards"][0]["name"]
    )
    # Flip one byte to corrupt the zstd frame.
    data = bytearray(shard.read_bytes())
    data[30] ^= 0xFF
    shard.write_bytes(data)
    with pytest.raises(zstandard.ZstdError):
        fetch_tokens(str(folder), 0)
    (folder / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="another dictionary"):
        fetch_tokens(str(folder), 1)


def test_write_rejects_non_empty_directory(corpus, tmp_path, vocabulary):
    (tmp_path / "notes").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_tokens(corpus([]), str(tmp_path), vocabulary, EOS_TOKEN_ID)


def test_sample_offsets_are_contiguous_across_shards(
    spark, sample_dir, sample_texts, ids_of
):
    expected, offset = [], 0
    for doc_id, text in sample_texts.items():
        ids = [*ids_of(text), EOS_TOKEN_ID]
        expected.append((doc_id, offset, len(ids), zlib.crc32(packed(ids))))
        offset += len(ids)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(queries.token_files(spark, sample_dir), expected)
