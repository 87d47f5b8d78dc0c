"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
import struct

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names used internally by the operators.
_CONFLICTING_COLUMNS = (
    "word position rank ids id piece block shard digest node class key row size lot number name"
    " target score document result terms quality content payload original width text_hash count"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate words from random syllables. Different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ké li mo nu pa re si to vü".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def packed(ids: list[int], code: str = "I") -> bytes:
    return struct.pack(f"<{len(ids)}{code}", *ids)


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return doc_id, text, "en", source, None if text is None else len(text)


def make_documents(texts: list[str | None]) -> list[tuple]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("clash"))
    return df.withColumns(
        {**extra_columns, "odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


EDGE_CASE_DOCUMENTS = [
    document(1, None),
    (2, "", None, None, 0),
    document(3, " \t\r\n\x0b\x0c "),
    document(4, "one", "books"),
    document(5, generate_text(5, 60)),
    document(5, generate_text(5, 60)),
    document(5, generate_text(6, 40), "books"),
    document(None, generate_text(7, 30)),
    document(None, generate_text(8, 30), None),
    (None, None, None, None, None),
    document(-(2**63), generate_text(9, 25)),
    document(
        2**63 - 1, "日本語 🙂 no\u00a0break\u2003wide \x00 nul " + generate_text(10, 25)
    ),
    document(11, generate_text(11, 90_000), "books"),
]
