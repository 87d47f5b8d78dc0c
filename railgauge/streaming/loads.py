"""Streaming ingestion of posts, train observations and rain readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railgauge.jobs.loads import load_posts, load_rain, load_trains
from railgauge.operators.rain_feed import filter_rain
from railgauge.operators.responses import is_board
from railgauge.operators.statuses import TRACKED_TERMS
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.runner import start_stream


def ingest_posts(
    lines: DataFrame,
    warehouse: Warehouse,
    terms: Sequence[str] = TRACKED_TERMS,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest tracked posts from a stream of raw lines and quarantine invalid lines."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        load_posts(batch_df, warehouse, load_id, terms)

    return start_stream("collect_posts", lines, process_batch, warehouse, every)


def ingest_trains(
    responses: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new poll. All responses for a poll must arrive together."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        load_trains(batch_df, stations, warehouse, load_id)

    return start_stream(
        "collect_trains", responses.filter(is_board()), process_batch, warehouse, every
    )


def ingest_rain(
    feed: DataFrame, sensors: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest each new download. The high-water mark is reread from the table for every batch."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        load_rain(batch_df, sensors, warehouse, load_id)

    return start_stream(
        "collect_rain", filter_rain(feed), process_batch, warehouse, every
    )
