"""Parse departure and arrival boards into one delay observation per train and poll.

A *sighting* is one train listed on one board. A train usually appears at several stations in the
same poll, and the boards may report conflicting values for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railgauge.functions.payloads import with_parsed_json
from railgauge.operators.joins import skew_join_summary
from railgauge.operators.responses import (
    ARRIVALS,
    BOARDS,
    DEPARTURES,
    EMPTY_BOARD,
    successful_response_body,
    call_outcome,
    is_http_ok,
    is_board,
)
from railgauge.partitioning import repartition_for_grouping
from railgauge.schemas import INT, LONG, OBSERVATIONS, STRING, build_schema

# The API's code for the tracked train operator.
OPERATOR_CODE = 63

# Board entry fields: column name -> (payload field name, data type).
_ENTRY_FIELDS = {
    "categoria": ("categoria", STRING),
    "numero": ("numeroTreno", LONG),
    "id_origine": ("codOrigine", STRING),
    "origine": ("origine", STRING),
    "destinazione": ("destinazione", STRING),
    "ritardo": ("ritardo", INT),
    "codice_cliente": ("codiceCliente", INT),
}
# The fields required by `build_observations`.
OBSERVATION_FIELDS = ("numero", "id_origine", "ritardo", "codice_cliente")

# Columns that identify a sighting's source board and position, as opposed to its content.
_POSITION_COLUMNS = ("endpoint", "response_id", "entry_no")


def regional_stations(stations: DataFrame, polling_list: DataFrame) -> DataFrame:
    """Return the known stations that are on the polling list, without duplicating any."""
    return stations.join(polling_list, F.col("id") == F.col("id_stazione"), "left_semi")


def filter_station_boards(stations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the departure and arrival responses for the given stations, including failures."""
    boards = responses.filter(is_board())
    join_condition = F.col("station_id") == F.col("id")
    return skew_join_summary(boards, stations.select("id"), join_condition, "left_semi")


def parse_boards(
    boards: DataFrame, columns: Iterable[str] = _ENTRY_FIELDS
) -> DataFrame:
    """Parse ``columns`` from each response's entries into ``board``, or set a failure ``reason``.

    The reason is the call outcome or ``unreadable``. Only rejected responses keep their raw body.
    Successful responses with an empty board are dropped.
    """
    body = successful_response_body()
    parsed = _with_parsed_board(
        boards.filter(~body.eqNullSafe(EMPTY_BOARD)), body, columns
    )
    is_unusable = F.col("board").isNull()
    reason = F.when(is_http_ok(), "unreadable").otherwise(call_outcome())
    return parsed.withColumns(
        {
            "reason": F.when(is_unusable, reason),
            "body": F.when(is_unusable, F.col("body")),
        }
    )


def filter_rejected_boards(parsed: DataFrame) -> DataFrame:
    """Return the raw responses rejected by `parse_boards`, with the rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).drop("board")


def unusable_boards(boards: DataFrame) -> DataFrame:
    """Return the failed or unparseable board responses, with the rejection reason."""
    return filter_rejected_boards(parse_boards(boards))


def board_sightings(
    responses: DataFrame, endpoints: Sequence[str] = BOARDS
) -> DataFrame:
    """Return one typed row per entry on each parseable board, without merging or filtering."""
    boards = responses.filter(
        F.col("endpoint").isin(*endpoints)
        & is_http_ok()
        & (F.col("body") != EMPTY_BOARD)
    )
    return explode_sightings(_with_parsed_board(boards, F.col("body"), _ENTRY_FIELDS))


def explode_sightings(parsed: DataFrame) -> DataFrame:
    """Explode the output of `parse_boards` into one row per sighting."""
    entries = parsed.select(
        "response_id",
        "poll_ts",
        "endpoint",
        "station_id",
        F.posexplode("board").alias("entry_no", "entry"),
    )
    return entries.filter(F.col("entry").isNotNull()).select(
        "response_id",
        "entry_no",
        "poll_ts",
        "endpoint",
        F.col("station_id").alias("stazione_rilevamento"),
        "entry.*",
    )


def parse_departures(responses: DataFrame) -> DataFrame:
    """Parse the departure boards into sightings."""
    return board_sightings(responses, [DEPARTURES])


def parse_arrivals(responses: DataFrame) -> DataFrame:
    """Parse the arrival boards into sightings."""
    return board_sightings(responses, [ARRIVALS])


def union_boards(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Union separately ingested departure and arrival sightings, keeping duplicates."""
    return departures.unionByName(arrivals)


def deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate sightings with identical content within a poll and station, keeping the first."""
    content_cols = [name for name in sightings.columns if name not in _POSITION_COLUMNS]
    first_position = F.min_by(F.struct(*_POSITION_COLUMNS), _sighting_order()).alias(
        "first"
    )
    deduplicated = sightings.groupBy(*content_cols).agg(first_position)
    return deduplicated.select(*content_cols, "first.*").select(sightings.columns)


def filter_operator_trains(
    sightings: DataFrame, operator_code: int = OPERATOR_CODE
) -> DataFrame:
    """Drop all of a train's sightings in a poll if any has a different or null operator code.

    Operators can share a train number, so a single mismatch makes the train ambiguous.
    """
    numbered = sightings.filter(F.col("numero").isNotNull())
    ambiguous_keys = (
        numbered.filter(~_matches_operator(operator_code))
        .select("poll_ts", "numero")
        .distinct()
    )
    filtered = skew_join_summary(
        numbered, ambiguous_keys, ["poll_ts", "numero"], "left_anti"
    )
    return filtered.select(sightings.columns)


def prune_board_columns(sightings: DataFrame) -> DataFrame:
    """Select only the sighting columns that are stored in an observation."""
    return sightings.select("poll_ts", "numero", "id_origine", "ritardo")


def merge_sightings(sightings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per poll and train, with its first non-null origin and first non-null delay.

    The two are selected independently. ``extra_aggs`` are computed over the same groups. The
    aggregation requires a sort, so the sightings are scanned once up front to size the partitions.
    """

    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), _sighting_order())).alias(
            name
        )

    group_keys = ["poll_ts", "numero"]
    numbered = repartition_for_grouping(
        sightings.filter(F.col("numero").isNotNull()), *group_keys
    )
    return numbered.groupBy(group_keys).agg(
        first_non_null("id_origine"), first_non_null("ritardo"), *extra_aggs
    )


def add_poll_timestamp(
    trains: DataFrame, poll_time: Column | datetime | None = None
) -> DataFrame:
    """Convert merged trains to observations, timestamped with ``poll_time`` or the poll's start."""
    timestamp = F.col("poll_ts") if poll_time is None else F.lit(poll_time)
    return trains.withColumn("data_rilevazione", timestamp).select(
        OBSERVATIONS.fieldNames()
    )


def sort_trains(observations: DataFrame) -> DataFrame:
    """Sort observations by train number, then by timestamp."""
    return observations.orderBy("numero", "data_rilevazione")


def train_snapshots(boards: DataFrame, operator_code: int = OPERATOR_CODE) -> DataFrame:
    """Build observations of the operator's trains from any number of complete polls."""
    return build_observations(board_sightings(boards), operator_code)


def build_observations(
    sightings: DataFrame, operator_code: int = OPERATOR_CODE
) -> DataFrame:
    """Build observations from the sightings of complete polls.

    This needs only one shuffle: duplicates cannot change a first value, and the
    `filter_operator_trains` condition is evaluated in the aggregation that merges the sightings.
    """
    merged = merge_sightings(
        sightings, F.bool_and(_matches_operator(operator_code)).alias("is_own")
    )
    return add_poll_timestamp(prune_board_columns(merged.filter("is_own")))


def _with_parsed_board(
    responses: DataFrame, body: Column, columns: Iterable[str]
) -> DataFrame:
    fields = {name: _ENTRY_FIELDS[name] for name in columns}
    parsed = with_parsed_json(
        responses, "board", body, ArrayType(build_schema(**dict(fields.values())))
    )
    renamed_schema = build_schema(
        **{name: data_type for name, (_, data_type) in fields.items()}
    )
    return parsed.withColumn("board", F.col("board").cast(ArrayType(renamed_schema)))


def _matches_operator(operator_code: int) -> Column:
    return F.col("codice_cliente").eqNullSafe(operator_code)


def _sighting_order() -> Column:
    """Return the sort key: station, departures before arrivals, ingestion order, board position."""
    is_arrival = (F.col("endpoint") == ARRIVALS).alias("is_arrival")
    return F.struct("stazione_rilevamento", is_arrival, "response_id", "entry_no")
