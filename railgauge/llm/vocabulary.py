"""A byte-level BPE vocabulary, with pre-tokenization that leaves the token ids unchanged.

Such a tokenizer never merges across the start of whitespace, or between a letter and a following
period or comma. This module calls the segments between these boundaries *words*: encoding them
separately gives the same ids as encoding the whole text. Any finer splitting is left to the
tokenizer, which has its own Unicode tables.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from railgauge.llm.arrays import RaggedArray
from railgauge.llm.runtime import resolve_file_system

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_WORDS_PER_CALL = 4096
_CACHED_WORDS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition, serialized with tasks so executors do not need the file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        fs, file_path = resolve_file_system(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
        )
        with fs.open_input_stream(file_path) as stream:
            config = json.loads(stream.read())
        if not _can_encode_by_word(config):
            raise ValueError(f"{file_path} is not a plain byte-level BPE tokenizer")
        return cls(json.dumps({**config, "truncation": None, "padding": None}))

    @property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, cached per process."""
        return _load_tokenizer_state(self.definition)[0]

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy dtype that holds every token id."""
        return _load_tokenizer_state(self.definition)[1]

    def pieces(self) -> pa.Table:
        """Return a table mapping each token ``id`` to its raw bytes, ``piece``."""
        # Printable Latin-1 bytes map to themselves; the rest map to code points from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = sorted(set(range(0x100)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable}
        char_to_byte |= {
            chr(code): byte for code, byte in enumerate(non_printable, 0x100)
        }
        tokens = self.tokenizer.get_vocab()
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token in tokens
        ]
        return pa.table({"id": pa.array(tokens.values(), pa.int32()), "piece": pieces})

    def encode_words(self, words: Sequence[str]) -> RaggedArray:
        """Return the token ids of each word."""
        ids = [np.empty(0, self.id_type)]
        sizes = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = list(words[start : start + _WORDS_PER_CALL])
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.id_type))
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return RaggedArray.from_sizes(np.concatenate(ids), np.concatenate(sizes))

    def encode_texts(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, using a bounded per-process cache of encoded words."""
        words, text_offsets = split_into_words(texts)
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache = _load_tokenizer_state(self.definition)[2]
        if len(cache) > _CACHED_WORDS:
            # Evict the most recently added words, which tend to be the rarest.
            for _ in range(len(cache) - _CACHED_WORDS * 3 // 4):
                cache.popitem()
        ids = list(map(cache.get, distinct))
        misses = [index for index, word_ids in enumerate(ids) if word_ids is None]
        encoded = self.encode_words(
            [distinct[index].decode() for index in misses]
        ).to_binary()
        for index, word_ids in zip(
            misses, encoded.to_numpy(zero_copy_only=False), strict=True
        ):
            ids[index] = cache[distinct[index]] = word_ids
        lookup = RaggedArray.from_binary(pa.array(ids, pa.large_binary()), self.id_type)
        return lookup.take(words.indices.to_numpy()).merged(text_offsets)


@lru_cache(maxsize=1)
def _load_tokenizer_state(definition: str) -> tuple[Tokenizer, str, dict[bytes, bytes]]:
    tokenizer = Tokenizer.from_str(definition)
    return (
        tokenizer,
        "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4",
        {},
    )


def _can_encode_by_word(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            re.search(r"[\s.,]", token["content"])
            or any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def split_into_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the UTF-8 words and each text's first word index. Ambiguous splits are skipped."""
    texts = RaggedArray.from_binary(column)
    data = texts.values
    previous, current = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    ambiguous = np.flatnonzero(is_boundary[1:-1] & (previous > 0x7F))
    is_boundary[ambiguous + 1] = ~np.isin(data[ambiguous - 1], _UNICODE_SPACE_BYTES)
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= ((current == ord(".")) | (current == ord(","))) & after_letter
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = RaggedArray(data, offsets).to_binary().dictionary_encode()
    return words, np.searchsorted(offsets, texts.offsets)
