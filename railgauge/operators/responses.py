"""Classify raw rail API responses by outcome and parse their train details."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.clock import hour_bucket
from railgauge.functions.payloads import json_bracket, with_parsed_json
from railgauge.schemas import INT, LONG, STRING, build_schema

# API endpoints.
DEPARTURES = "partenze"
ARRIVALS = "arrivi"
DETAILS = "andamentoTreno"
ORIGIN_SEARCH = "cercaNumeroTreno"
BOARDS = (DEPARTURES, ARRIVALS)

# Call outcomes.
OK = "ok"
NOT_FOUND = "not_found"
BLOCKED = "blocked"
ERROR = "error"

# Most boards are empty. They are detected by string comparison to skip JSON parsing.
EMPTY_BOARD = "[]"

# Train detail fields: output column -> (payload field, data type).
DETAIL_FIELDS = {
    "categoria": ("categoria", STRING),
    "numero": ("numeroTreno", LONG),
    "origine": ("origine", STRING),
    "destinazione": ("destinazione", STRING),
    "id_origine": ("idOrigine", STRING),
    "id_destinazione": ("idDestinazione", STRING),
    "ritardo": ("ritardo", INT),
    "orario_partenza": ("compOrarioPartenza", STRING),
    "orario_partenza_effettivo": ("compOrarioPartenzaZeroEffettivo", STRING),
}


def is_board() -> Column:
    """Return whether the call requested a departure or arrival board."""
    return F.col("endpoint").isin(*BOARDS)


def is_http_ok() -> Column:
    """Return whether the response has HTTP status 200."""
    return F.col("status") == 200


def call_outcome(is_valid: Column | bool = True) -> Column:
    """Map the HTTP status to an outcome. A 200 response is an error unless ``is_valid`` is true."""
    return (
        F.when(is_http_ok() & is_valid, OK)
        .when(F.col("status") == 204, NOT_FOUND)
        .when(F.col("status") == 403, BLOCKED)
        .otherwise(ERROR)
    )


def successful_response_body() -> Column:
    """Return the response body for HTTP 200, or null for any other status."""
    return F.when(is_http_ok(), F.col("body"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and a ``readable`` flag for HTTP 200 responses of the expected JSON type."""
    bracket = F.when(F.col("body") == EMPTY_BOARD, "[").otherwise(json_bracket("body"))
    is_readable = F.when(is_http_ok(), bracket).eqNullSafe(
        F.when(is_board(), "[").otherwise("{")
    )
    return responses.withColumns({"outcome": call_outcome(), "readable": is_readable})


def count_response_outcomes(responses: DataFrame) -> DataFrame:
    """Count calls by outcome for each poll and endpoint, to surface blocking and outages."""
    outcome = F.col("outcome")
    return (
        classify_responses(responses)
        .groupBy("poll_ts", "endpoint")
        .agg(
            F.count("*").alias("responses"),
            *[
                F.count_if(outcome == o).alias(f"num_{o}")
                for o in (OK, NOT_FOUND, BLOCKED, ERROR)
            ],
            F.count_if((outcome == OK) & ~F.col("readable")).alias("num_unreadable"),
        )
    )


def compute_call_totals(responses: DataFrame) -> DataFrame:
    """Count total, blocked and failed calls per hour and endpoint."""
    outcome = call_outcome()
    return responses.groupBy(hour_bucket("poll_ts").alias("data_ora"), "endpoint").agg(
        F.count("*").alias("responses"),
        F.count_if(outcome == BLOCKED).alias("num_blocked"),
        F.count_if(outcome == ERROR).alias("num_error"),
    )


def compute_service_health(totals: DataFrame) -> DataFrame:
    """Sum the output of `compute_call_totals` across batches and add the failure rate."""
    counts = [
        F.sum(name).alias(name) for name in ("responses", "num_blocked", "num_error")
    ]
    failure_rate = (F.col("num_blocked") + F.col("num_error")) / F.col("responses")
    return (
        totals.groupBy("data_ora", "endpoint")
        .agg(*counts)
        .withColumn("failure_share", failure_rate)
    )


def parse_detail_responses(
    responses: DataFrame, columns: Iterable[str] = DETAIL_FIELDS
) -> DataFrame:
    """Parse train detail responses into a ``details`` struct, null if there is no JSON object."""
    fields = {name: DETAIL_FIELDS[name] for name in columns}
    detail_responses = responses.filter(F.col("endpoint") == DETAILS)
    parsed = with_parsed_json(
        detail_responses,
        "details",
        successful_response_body(),
        build_schema(**dict(fields.values())),
    )
    output_schema = build_schema(
        **{name: data_type for name, (_, data_type) in fields.items()}
    )
    return parsed.withColumn("details", F.col("details").cast(output_schema))


def extract_train_details(responses: DataFrame) -> DataFrame:
    """Return one typed row per readable detail response, including the requested origin."""
    parsed = parse_detail_responses(responses.filter(is_http_ok()))
    return parsed.filter(F.col("details").isNotNull()).select(
        "response_id",
        "poll_ts",
        F.col("id_origine").alias("requested_origin"),
        "details.*",
    )
