"""Text helpers for detecting complaints and extracting hashtags and train numbers from posts."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.columns import ColumnOrName, as_column

# Italian word stems that indicate a complaint: delay, breakdown, cancellation and standstill.
COMPLAINT_STEMS = (
    "ritard",
    "guast",
    "cancellazion",
    "cancellat",
    "soppress",
    "fermo",
    "fermi",
)

# Matches "treno", one space and a complete digit sequence short enough to fit in a bigint.
_TRAIN_MENTION_REGEX = r"treno ([0-9]{1,18})(?![0-9])"


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text to one line by replacing tabs with spaces and removing line feeds."""
    return F.replace(F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\n"), F.lit(""))


def contains_any(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Check whether the text contains any of the terms as a substring, ignoring case."""
    return F.lower(text).rlike(_build_alternation_regex(terms))


def complaint_flag(
    text: ColumnOrName,
    stems: Sequence[str] = COMPLAINT_STEMS,
    at_word_start: bool = False,
) -> Column:
    """Return 1 if the text contains a complaint stem (case-insensitive), otherwise 0.

    By default, stems also match inside words, as in "confermo". With ``at_word_start``, a stem
    must not be preceded by a letter.
    """
    boundary = r"(?:\A|\P{L})" if at_word_start else ""
    return F.when(
        F.lower(text).rlike(boundary + _build_alternation_regex(stems)), 1
    ).otherwise(0)


def find_complaint_stems(
    lower_text: ColumnOrName, stems: Sequence[str] = COMPLAINT_STEMS
) -> Column:
    """Return the distinct complaint stems found in already lowercased text."""
    lower_text = as_column(lower_text)
    return F.array_compact(
        F.array(*[F.when(lower_text.contains(stem), stem) for stem in stems])
    )


def remove_complaint_words(
    text: ColumnOrName, stems: Sequence[str] = COMPLAINT_STEMS
) -> Column:
    """Lowercase the text and remove space-delimited words that contain a complaint stem."""
    return F.regexp_replace(
        F.lower(text), f"(?<![^ ])[^ ]*?{_build_alternation_regex(stems)}[^ ]*", ""
    )


def extract_words(text: ColumnOrName, at_least: int = 1) -> Column:
    """Extract words of ``at_least`` or more letters, excluding punctuation, digits and emoji."""
    return F.regexp_extract_all(text, F.lit(rf"\p{{L}}{{{at_least},}}"), 0)


def extract_hashtags(entities: ColumnOrName) -> Column:
    """Return a status's hashtags in order, including duplicates, or an empty array if none."""
    hashtags = as_column(entities)["hashtags"]["text"]
    return F.coalesce(hashtags, F.array().cast("array<string>"))


def normalize_hashtags(hashtags: ColumnOrName) -> Column:
    """Lowercase and deduplicate a post's non-null hashtags, then sort them by code point."""
    lower_tags = F.transform(F.array_compact(hashtags), lambda tag: F.lower(tag))
    return F.sort_array(F.array_distinct(lower_tags))


def named_trains(text: ColumnOrName) -> Column:
    """Extract the distinct train numbers mentioned in the text, as in "treno 24531"."""
    train_numbers = F.regexp_extract_all(F.lower(text), F.lit(_TRAIN_MENTION_REGEX), 1)
    return F.array_distinct(train_numbers.cast("array<bigint>"))


def _build_alternation_regex(terms: Sequence[str]) -> str:
    if isinstance(terms, str) or not terms:
        raise ValueError(f"expected a list of at least one term, got {terms!r}")
    return "(?:" + "|".join(re.escape(term.lower()) for term in terms) + ")"
