"""Parse, validate and flatten raw lines from the post stream into post records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railgauge.functions.clock import parse_status_time
from railgauge.functions.columns import evaluate_once
from railgauge.functions.payloads import with_parsed_json
from railgauge.functions.text import (
    complaint_flag,
    contains_any,
    extract_hashtags,
    normalize_text,
)
from railgauge.schemas import STATUS_LINES, STRING, build_schema

# Posts are collected if they mention the train operator.
TRACKED_TERMS = ("trenord",)

# The subset of status fields needed to build a post.
_STATUS_SCHEMA = build_schema(
    id_str=STRING,
    text=STRING,
    created_at=STRING,
    user=build_schema(name=STRING, screen_name=STRING),
    entities=build_schema(hashtags=ArrayType(build_schema(text=STRING))),
)


def parse_statuses(lines: DataFrame) -> DataFrame:
    """Parse each line into status columns, adding a rejection ``reason`` for invalid lines."""
    status = F.col("status")
    parsed = with_parsed_json(lines, "status", "payload", _STATUS_SCHEMA).withColumn(
        "created_at", evaluate_once(parse_status_time(status["created_at"]))
    )
    is_empty = F.col("payload").isNull() | ~F.col("payload").rlike(r"[^ \t\r\n]")
    has_missing_field = (
        status["id_str"].isNull()
        | status["text"].isNull()
        | status["created_at"].isNull()
    )
    reason = (
        F.when(is_empty, "empty")
        .when(status.isNull(), "malformed")
        .when(has_missing_field, "missing_field")
        .when(F.col("created_at").isNull(), "bad_time")
    )
    return parsed.select(
        *lines.columns,
        "status.id_str",
        "status.text",
        "created_at",
        "status.user",
        "status.entities",
        reason.alias("reason"),
    )


def filter_valid_statuses(parsed: DataFrame) -> DataFrame:
    """Return the rows from `parse_statuses` that passed validation."""
    return parsed.filter(F.col("reason").isNull()).drop("payload", "reason")


def filter_rejected_statuses(parsed: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `parse_statuses`, with the rejection reason."""
    rejected = parsed.filter(F.col("reason").isNotNull())
    return rejected.select(*STATUS_LINES.fieldNames(), "reason")


def filter_tracked(
    statuses: DataFrame, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Keep statuses whose raw text contains any of ``terms``, ignoring case."""
    return statuses.filter(contains_any("text", terms))


def project_posts(statuses: DataFrame) -> DataFrame:
    """Flatten statuses into posts with single-line text and a complaint flag."""
    text = normalize_text("text")
    return statuses.select(
        F.col("id_str").alias("id"),
        text.alias("text"),
        F.col("user.name").alias("user_name"),
        F.col("user.screen_name").alias("user_screen_name"),
        extract_hashtags("entities").alias("hashtags"),
        complaint_flag(text).alias("disagio"),
        "created_at",
    )


def extract_tracked_posts(
    parsed: DataFrame, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Extract tracked posts from `parse_statuses` output, keeping duplicates and late arrivals."""
    return project_posts(filter_tracked(filter_valid_statuses(parsed), terms))
