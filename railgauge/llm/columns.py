"""Column expressions and sort orders shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_REGEX = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_REGEX), 0)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, to avoid conflicts with other columns."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def sort_by_doc_id(texts: DataFrame) -> DataFrame:
    """Sort by ascending ``doc_id`` within and across partitions, with nulls last.

    The text hash breaks ties, which also reduces skew when many rows share an id.
    """
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    return texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
