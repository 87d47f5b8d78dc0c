"""Streaming jobs that incrementally maintain the hourly table or one of its components."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge import schemas
from railgauge.functions.clock import TRAIN_CLOCK_OFFSET_HOURS, hour_bucket, shift_hours
from railgauge.jobs.hourly import FactTables, rebuild_hourly, refresh_hourly
from railgauge.operators.delays import (
    compute_hourly_delay_from_totals,
    compute_train_hourly_totals,
)
from railgauge.operators.integration import join_hourly_aggregates
from railgauge.operators.posts import (
    compute_hourly_complaints,
    compute_hourly_complaints_from_totals,
)
from railgauge.operators.rain import hourly_rainfall, compute_sensor_rainfall
from railgauge.operators.statuses import (
    TRACKED_TERMS,
    parse_statuses,
    extract_tracked_posts,
)
from railgauge.partitioning import tasks_for
from railgauge.schemas import LONG, MILLIMETRE_SUM, STRING, TIMESTAMP, build_schema
from railgauge.sources.hours import HourSet
from railgauge.sources.table import TableLayout
from railgauge.sources.warehouse import HOURLY, OBSERVATIONS, POSTS, READINGS, Warehouse
from railgauge.streaming.runner import start_stream

_HOURLY_LAYOUT_OPTIONS = {"time": "data_ora", "grain": "month", "key": ("data_ora",)}

LIVE_HOURLY_DELAY = TableLayout(
    "live_hourly_delay", schemas.HOURLY_DELAY, **_HOURLY_LAYOUT_OPTIONS
)
LIVE_HOURLY_COMPLAINTS = TableLayout(
    "live_hourly_complaints", schemas.HOURLY_COMPLAINTS, **_HOURLY_LAYOUT_OPTIONS
)
LIVE_HOURLY = TableLayout("live_hourly", schemas.HOURLY, **_HOURLY_LAYOUT_OPTIONS)

_DELAY_TOTALS_SCHEMA = build_schema(
    data_ora=TIMESTAMP, numero=LONG, delay_sum=LONG, delay_count=LONG
)
_SOURCE_TOTALS_SCHEMA = build_schema(
    _DELAY_TOTALS_SCHEMA,
    source=STRING,
    somma_disagio=LONG,
    num_tweets=LONG,
    id_sensore=LONG,
    valore=MILLIMETRE_SUM,
)
_DELAY_TOTALS_STATE = TableLayout(
    "_state/hourly_delay", _DELAY_TOTALS_SCHEMA, time="data_ora"
)
_SEEN_POSTS_STATE = TableLayout(
    "_state/hourly_complaints", schemas.POST_FLAGS, time="created_at"
)
_SOURCE_TOTALS_STATE = TableLayout(
    "_state/hourly", _SOURCE_TOTALS_SCHEMA, time="data_ora", order=("source",)
)


def track_hourly_delay(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `LIVE_HOURLY_DELAY`, counting every row, including late arrivals and duplicates."""
    state_table = warehouse.table(_DELAY_TOTALS_STATE)
    target_table = warehouse.table(LIVE_HOURLY_DELAY)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        appended_df = state_table.append(
            compute_train_hourly_totals(batch_df, TRAIN_CLOCK_OFFSET_HOURS), load_id
        )
        target_table.upsert(
            _compute_hourly_delays(
                state_table.read(HourSet.of(appended_df, "data_ora"))
            )
        )

    delays = observations.select("numero", "ritardo", "data_rilevazione")
    return start_stream("hourly_delay", delays, process_batch, warehouse, every)


def track_hourly_complaints(
    lines: DataFrame,
    warehouse: Warehouse,
    terms: Sequence[str] = TRACKED_TERMS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `LIVE_HOURLY_COMPLAINTS` from raw status lines, deduplicating posts."""
    state_table = warehouse.table(_SEEN_POSTS_STATE)
    target_table = warehouse.table(LIVE_HOURLY_COMPLAINTS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        appended_df = state_table.append(batch_df.distinct(), load_id)
        target_table.upsert(
            compute_hourly_complaints(
                state_table.read(HourSet.of(appended_df, "created_at")).distinct()
            )
        )

    post_flags = extract_tracked_posts(parse_statuses(lines), terms).select(
        schemas.POST_FLAGS.fieldNames()
    )
    return start_stream(
        "hourly_complaints", post_flags, process_batch, warehouse, every
    )


def track_integrated_hourly(
    observations: DataFrame,
    posts: DataFrame,
    readings: DataFrame,
    sensors: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `LIVE_HOURLY` as data arrives from its three sources.

    The sources are unioned into one stream so the table has a single writer. Post and reading
    totals are held in the state table and only published once their hour has an observation.
    """
    state_table = warehouse.table(_SOURCE_TOTALS_STATE)
    target_table = warehouse.table(LIVE_HOURLY)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        appended_df = state_table.append(
            _aggregate_source_totals(batch_df), load_id, as_dealt=True
        )
        target_table.upsert(
            _build_integrated_hourly(
                state_table.read(HourSet.of(appended_df, "data_ora")), sensors
            )
        )

    observed_at = shift_hours("data_rilevazione")
    sources = {
        "trains": observations.select(observed_at.alias("at"), "numero", "ritardo"),
        "posts": posts.select(F.col("created_at").alias("at"), "disagio"),
        "rain": readings.select(F.col("data_ora").alias("at"), "id_sensore", "valore"),
    }
    tagged_dfs = [df.withColumn("source", F.lit(name)) for name, df in sources.items()]
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return start_stream("integrated_hourly", events, process_batch, warehouse, every)


def start_hourly_refresh(
    sensors: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally refresh the stored hourly table so that it matches a full rebuild.

    The first run computes all hours. After that, the checkpoint tracks new files, whether written
    by a load or a correction, and only the hours they affect are recomputed.
    """
    warehouse.table(HOURLY).recover()
    if not warehouse.table(HOURLY).periods():
        rebuild_hourly(FactTables.in_warehouse(warehouse), sensors, warehouse)

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        hours = HourSet.of(batch_df, "data_ora")
        refresh_hourly(
            FactTables.in_warehouse(warehouse, hours), sensors, warehouse, hours
        )

    tables = [warehouse.table(layout) for layout in (OBSERVATIONS, POSTS, READINGS)]
    fact_streams = FactTables(*[table.stream_written() for table in tables])
    return start_stream(
        "follow_loads", fact_streams.times(), process_batch, warehouse, every
    )


def _aggregate_source_totals(events: DataFrame) -> DataFrame:
    """Compute hourly totals in range partitions small enough for a task to aggregate and write."""
    group_keys = ["data_ora", "source", "numero", "id_sensore"]
    with_hour_df = events.withColumn("data_ora", hour_bucket("at")).drop("at")
    repartitioned_df = with_hour_df.repartitionByRange(
        tasks_for(with_hour_df), *group_keys
    )
    return repartitioned_df.groupBy(group_keys).agg(
        F.sum("ritardo").alias("delay_sum"),
        F.count("ritardo").alias("delay_count"),
        F.sum("disagio").alias("somma_disagio"),
        F.count("disagio").alias("num_tweets"),
        F.sum("valore").alias("valore"),
    )


def _build_integrated_hourly(totals: DataFrame, sensors: DataFrame) -> DataFrame:
    trains, posts, rain = (
        totals.filter(F.col("source") == s) for s in ("trains", "posts", "rain")
    )
    return join_hourly_aggregates(
        _compute_hourly_delays(trains),
        compute_hourly_complaints_from_totals(
            _sum_by_key(posts, ["data_ora"], ["somma_disagio", "num_tweets"])
        ),
        hourly_rainfall(compute_sensor_rainfall(rain, sensors)),
    )


def _compute_hourly_delays(totals: DataFrame) -> DataFrame:
    train_hourly_totals = _sum_by_key(
        totals, ["data_ora", "numero"], ["delay_sum", "delay_count"]
    )
    return compute_hourly_delay_from_totals(train_hourly_totals)


def _sum_by_key(
    totals: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum the partial aggregates that different batches stored for the same key."""
    return totals.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in columns])
