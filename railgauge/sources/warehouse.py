"""The warehouse directory that jobs write to, and the layouts of its main tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge import schemas
from railgauge.session import configure, new_scratch_path
from railgauge.sources import archive
from railgauge.sources.archive import Archive
from railgauge.sources.table import TableLayout, Table

OBSERVATIONS = TableLayout(
    archive.OBSERVATIONS,
    schemas.OBSERVATIONS,
    time="data_rilevazione",
    order=("data_rilevazione", "numero"),
)
POSTS = TableLayout(archive.POSTS, schemas.POSTS, time="created_at")
READINGS = TableLayout(
    archive.READINGS, schemas.READINGS, time="data_ora", key=("id_sensore", "data_ora")
)
HOURLY = TableLayout(
    "hourly", schemas.HOURLY, time="data_ora", grain="month", key=("data_ora",)
)

# Quarantine tables: records rejected by each load, stored unchanged for inspection.
REJECTED_STATUSES = TableLayout(
    "rejected_statuses",
    schemas.build_schema(schemas.STATUS_LINES, reason=schemas.STRING),
    time="received_at",
)
REJECTED_BOARDS = TableLayout(
    "rejected_boards",
    schemas.build_schema(schemas.RESPONSES, reason=schemas.STRING),
    time="poll_ts",
)
REJECTED_READINGS = TableLayout(
    "rejected_readings", schemas.SENSOR_FEED, time="download_ts"
)

# The boards in each poll's first load, used to distinguish a rerun from a late-arriving board.
POLL_BOARDS_STATE = TableLayout(
    "_state/poll_boards",
    schemas.build_schema(poll_ts=schemas.TIMESTAMP, response_id=schemas.LONG),
    time="poll_ts",
)

# All tables written by the load jobs.
LOADED_TABLES = (
    OBSERVATIONS,
    POSTS,
    READINGS,
    REJECTED_STATUSES,
    REJECTED_BOARDS,
    REJECTED_READINGS,
    POLL_BOARDS_STATE,
)


class Warehouse:
    """Tables and streaming checkpoints under one root directory.

    With ``history``, the observations, posts and readings tables are seeded from that archive,
    which is treated as read-only.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: Archive | None = None
    ):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self._history = history

    @classmethod
    def scratch(cls, spark: SparkSession, history: Archive | None = None) -> Warehouse:
        """Create a warehouse in the shared scratch directory for a trial run."""
        return cls(spark, new_scratch_path(spark, "warehouse"), history)

    def path(self, name: str) -> str:
        """Return the path of a table, model or export in this warehouse."""
        return f"{self.folder}/{name}"

    def table(self, layout: TableLayout) -> Table:
        """Return the table for ``layout``. Apart from any history, it is empty until written to."""
        history = self._history.read(layout.name) if self._has_history(layout) else None
        return Table(self.spark, self.path(layout.name), layout, history)

    def stream(self, layout: TableLayout) -> DataFrame:
        """Stream a table's history and the rows written to it. Rows may be redelivered."""
        table_stream = self.table(layout).stream_written()
        if not self._has_history(layout):
            return table_stream
        return table_stream.union(self._history.stream(layout.name))

    def _has_history(self, layout: TableLayout) -> bool:
        return self._history is not None and layout.name in archive.HISTORY_TABLES
