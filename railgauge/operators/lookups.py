"""Train lookups against ingested API responses. Each API call is modelled as a join.

The API requires both a train number and its origin station. If the origin is missing or wrong,
it must first be resolved with a search by train number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.clock import epoch_micros
from railgauge.functions.payloads import with_parsed_json
from railgauge.operators.boards import parse_arrivals, board_sightings, parse_departures
from railgauge.operators.joins import skew_join_summary
from railgauge.operators.responses import (
    ERROR,
    NOT_FOUND,
    OK,
    ORIGIN_SEARCH,
    successful_response_body,
    call_outcome,
    parse_detail_responses,
    is_http_ok,
)
from railgauge.schemas import STRING, build_schema

_TRAIN_KEY = ["poll_ts", "numero"]
_DETAIL_CALL_KEY = ["poll_ts", "numero", "id_origine"]

_ROUTE_FIELDS = (
    "categoria",
    "origine",
    "destinazione",
    "id_origine",
    "id_destinazione",
    "ritardo",
)
_ALL_FIELDS = (*_ROUTE_FIELDS, "orario_partenza", "orario_partenza_effettivo")


def resolve_origins(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill missing origins from the same poll's origin search and record the outcome."""
    given_origin = F.col("id_origine")
    outcome = F.when(given_origin.isNotNull(), "given").otherwise(
        _outcome_or_error("search.outcome")
    )
    return skew_join_summary(
        requests, _get_origin_search_results(responses), _TRAIN_KEY, "left"
    ).select(
        "request_id",
        "poll_ts",
        "numero",
        F.coalesce(given_origin, "search.id_origine").alias("id_origine"),
        outcome.alias("outcome"),
    )


def lookup_trains(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's outcome, with the train details if the lookup succeeded."""
    return _lookup_details(requests, responses, _ALL_FIELDS).select(
        "request_id",
        "numero",
        F.col("id_origine").alias("requested_origin"),
        "outcome",
        *[f"answer.{name}" for name in _ALL_FIELDS],
    )


def enrich_departures(responses: DataFrame) -> DataFrame:
    """Enrich departure board entries with train details, dropping failed lookups."""
    return _enrich_sightings(parse_departures(responses), responses)


def enrich_arrivals(responses: DataFrame) -> DataFrame:
    """Enrich arrival board entries with train details, dropping failed lookups."""
    return _enrich_sightings(parse_arrivals(responses), responses)


def compute_board_detail_mismatch(responses: DataFrame) -> DataFrame:
    """Compare each station's board delays with the train detail delays from the same poll."""
    entries = board_sightings(responses).dropna(
        subset=["stazione_rilevamento", "ritardo"]
    )
    abs_diff = F.abs(F.col("ritardo").cast("bigint") - F.col("answer.ritardo"))
    return (
        skew_join_summary(
            entries, _get_detail_results(responses, ["ritardo"]), _DETAIL_CALL_KEY
        )
        .filter(F.col("answer.ritardo").isNotNull())
        .groupBy(F.col("stazione_rilevamento").alias("station_id"))
        .agg(
            F.count("*").alias("compared"),
            F.count_if(abs_diff > 0).alias("differing"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )


def build_train_states(observations: DataFrame) -> DataFrame:
    """Build the initial, unrefreshed state per train and origin from its latest stored delay."""
    latest_delay = F.max_by("ritardo", _time_delay_sort_key()).alias("ritardo")
    return (
        observations.filter(F.col("id_origine").isNotNull())
        .groupBy("numero", "id_origine")
        .agg(F.max("data_rilevazione").alias("stored_at"), latest_delay)
        .select(
            "numero",
            "id_origine",
            "stored_at",
            F.col("ritardo").alias("old_ritardo"),
            "ritardo",
            F.lit(None).cast("timestamp").alias("refreshed_at"),
            F.lit(None).cast("bigint").alias("response_id"),
        )
    )


def merge_train_states(states: DataFrame) -> DataFrame:
    """Merge states per train and origin, keeping the latest stored delay and non-stale refresh."""
    latest_stored = F.max(F.struct("stored_at", "old_ritardo")).alias("stored")
    latest_refresh = F.max(F.struct("refreshed_at", "response_id", "ritardo")).alias(
        "refresh"
    )
    merged = states.groupBy("numero", "id_origine").agg(latest_stored, latest_refresh)
    is_current = F.col("refresh.refreshed_at") >= F.col("stored.stored_at")
    delay = F.when(is_current, F.col("refresh.ritardo")).otherwise(
        F.col("stored.old_ritardo")
    )
    return merged.select(
        "numero",
        "id_origine",
        "stored.*",
        delay.alias("ritardo"),
        F.when(is_current, F.col("refresh.refreshed_at")).alias("refreshed_at"),
        F.when(is_current, F.col("refresh.response_id")).alias("response_id"),
    )


def refresh_delays(states: DataFrame, responses: DataFrame) -> DataFrame:
    """Update each train state with the latest detail response delay, unless the state is newer."""
    updates = (
        parse_detail_responses(responses.filter(is_http_ok()), ["ritardo"])
        .filter(F.col("details.ritardo").isNotNull())
        .groupBy("numero", "id_origine")
        .agg(F.max(F.struct("poll_ts", "response_id", "details.ritardo")).alias("news"))
    )
    is_later_response = F.col("news.response_id") > F.col("response_id")
    is_newer = F.coalesce(
        F.when(F.col("news.poll_ts") == F.col("refreshed_at"), is_later_response),
        F.col("news.poll_ts") >= F.coalesce("refreshed_at", "stored_at"),
    )
    source_fields = {
        "ritardo": "ritardo",
        "refreshed_at": "poll_ts",
        "response_id": "response_id",
    }
    updated_columns = {
        name: F.when(is_newer, F.col("news")[source]).otherwise(F.col(name))
        for name, source in source_fields.items()
    }
    return (
        states.join(updates, ["numero", "id_origine"], "left")
        .withColumns(updated_columns)
        .drop("news")
    )


def _time_delay_sort_key() -> Column:
    """Build a numeric sort key that orders observations by time, then delay, with nulls first.

    A numeric key allows hash aggregation, whereas a struct key makes Spark sort all rows first.
    """
    micros = F.coalesce(epoch_micros("data_rilevazione"), F.lit(-(2**63)))
    delay = F.coalesce("ritardo", F.lit(-(2**32)))
    return micros.cast("decimal(19,0)") * 2**33 + delay


def _enrich_sightings(sightings: DataFrame, responses: DataFrame) -> DataFrame:
    requests = sightings.select(
        "response_id",
        "entry_no",
        F.col("stazione_rilevamento").alias("station_id"),
        *_DETAIL_CALL_KEY,
    )
    matched = _lookup_details(requests, responses, _ROUTE_FIELDS).filter(
        F.col("outcome") == OK
    )
    return matched.select(
        "response_id",
        "entry_no",
        "poll_ts",
        "station_id",
        "numero",
        *[f"answer.{name}" for name in _ROUTE_FIELDS],
    )


def _lookup_details(
    requests: DataFrame, responses: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Look up details by poll, train number and origin, adding ``outcome`` and ``answer``.

    If the requested origin is null or its lookup returns not found, fall back to the origin from
    the origin search. The fallback depends only on the poll and train number, so it is computed
    once per key rather than once per request.
    """
    details = _get_detail_results(responses, fields)
    search_outcome = F.col("outcome")
    fallback_details = (
        _get_origin_search_results(responses)
        .select(*_TRAIN_KEY, "search.*")
        .join(details, _DETAIL_CALL_KEY, "left")
        .select(
            *_TRAIN_KEY,
            F.when(search_outcome == OK, F.col("answer.outcome"))
            .otherwise(search_outcome)
            .alias("second_outcome"),
            F.col("answer").alias("second_answer"),
        )
    )
    needs_fallback = F.col("id_origine").isNull() | (
        F.col("answer.outcome") == NOT_FOUND
    )
    outcome = F.when(needs_fallback, F.col("second_outcome")).otherwise(
        F.col("answer.outcome")
    )
    return (
        skew_join_summary(requests, details, _DETAIL_CALL_KEY, "left")
        .join(fallback_details, _TRAIN_KEY, "left")
        .select(
            *requests.columns,
            _outcome_or_error(outcome).alias("outcome"),
            F.when(needs_fallback, F.col("second_answer"))
            .otherwise(F.col("answer"))
            .alias("answer"),
        )
    )


def _get_origin_search_results(responses: DataFrame) -> DataFrame:
    """Return a ``search`` struct with the outcome and origin for each poll and train number."""
    search_responses = responses.filter(F.col("endpoint") == ORIGIN_SEARCH)
    parsed = with_parsed_json(
        search_responses,
        "found",
        successful_response_body(),
        build_schema(codLocOrig=STRING),
    )
    origin = F.col("found.codLocOrig")
    result = F.struct(
        call_outcome(origin.isNotNull()).alias("outcome"), origin.alias("id_origine")
    )
    return _get_latest_responses(
        parsed.withColumn("search", result), _TRAIN_KEY, "search"
    )


def _get_detail_results(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return an ``answer`` struct per poll, train and origin; ``fields`` are null on failure."""
    result = F.struct(
        call_outcome(F.col("details").isNotNull()).alias("outcome"), "details.*"
    )
    parsed = parse_detail_responses(responses, fields).withColumn("answer", result)
    return _get_latest_responses(parsed, _DETAIL_CALL_KEY, "answer")


def _get_latest_responses(
    responses: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Return ``value_col`` from the last ingested response per key, regardless of status."""
    # Null join keys never match. Filtering them here lets two joins reuse one parse and shuffle.
    for key in keys:
        responses = responses.filter(F.col(key).isNotNull())
    return responses.groupBy(*keys).agg(
        F.max_by(value_col, "response_id").alias(value_col)
    )


def _outcome_or_error(outcome: Column | str) -> Column:
    """Default the outcome to an error when no response was ingested for the call."""
    return F.coalesce(outcome, F.lit(ERROR))
