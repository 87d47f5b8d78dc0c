"""Streaming health monitoring for the rail service API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railgauge.operators.responses import compute_call_totals, compute_service_health
from railgauge.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from railgauge.sources.hours import HourSet
from railgauge.sources.table import TableLayout
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.runner import start_stream

_CALL_TOTALS_SCHEMA = build_schema(
    data_ora=TIMESTAMP,
    endpoint=STRING,
    responses=LONG,
    num_blocked=LONG,
    num_error=LONG,
)
_CALL_TOTALS_STATE = TableLayout(
    "_state/service_health", _CALL_TOTALS_SCHEMA, time="data_ora"
)

SERVICE_HEALTH = TableLayout(
    "service_health",
    build_schema(_CALL_TOTALS_SCHEMA, failure_share=DOUBLE),
    time="data_ora",
    grain="month",
    key=("data_ora",),
)


def watch_service_health(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `SERVICE_HEALTH` so blocked requests are detected in time to act.

    Late-arriving responses are always counted, regardless of their delay.
    """
    state_table = warehouse.table(_CALL_TOTALS_STATE)
    target_table = warehouse.table(SERVICE_HEALTH)

    def upsert_service_health(batch_df: DataFrame, load_id: str) -> None:
        appended_df = state_table.append(compute_call_totals(batch_df), load_id)
        target_table.upsert(
            compute_service_health(
                state_table.read(HourSet.of(appended_df, "data_ora"))
            )
        )

    calls_df = responses.select("poll_ts", "endpoint", "status")
    return start_stream(
        "call_totals", calls_df, upsert_service_health, warehouse, every
    )
