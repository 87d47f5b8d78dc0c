"""Run streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railgauge.session import cleaning_up
from railgauge.sources.warehouse import Warehouse

CHECKPOINT_DIR = "_checkpoints"

# Spark sets this local property on the query's thread. The ID is stored in the checkpoint, so it is
# stable across restarts. A new checkpoint resets batch IDs to 0 but also gets a new query ID.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_stream(
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, load_id)`` for each micro-batch.

    With ``trigger_interval`` (e.g. ``"10 minutes"``), the query runs until stopped. Otherwise, it
    processes all available data and terminates. It resumes from its checkpoint in the warehouse,
    and a replayed batch keeps the same ``load_id``.
    """
    spark_context = warehouse.spark.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cleaning_up():
            batch_handler(
                batch_df,
                f"{spark_context.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id}",
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"{CHECKPOINT_DIR}/{name}"))
        .trigger(**trigger)
        .start()
    )
