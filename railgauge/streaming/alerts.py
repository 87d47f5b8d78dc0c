"""Streaming alerts for late trains, complaint bursts and confirmed complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge import schemas
from railgauge.functions.clock import shift_hours
from railgauge.operators.changes import find_changed_rows
from railgauge.operators.joins import skew_join_summary
from railgauge.operators.mentions import (
    extract_train_mentions,
    find_observations_near_mentions,
)
from railgauge.operators.posts import find_complaint_bursts, is_complaint
from railgauge.operators.punctuality import (
    LATE_MEAN_THRESHOLD,
    find_alert_candidates,
    get_earliest_alerts,
)
from railgauge.schemas import DATE, INT, LONG, STRING, TIMESTAMP, build_schema
from railgauge.session import cached
from railgauge.sources.hours import HourSet
from railgauge.sources.table import TableLayout, Table
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.runner import start_stream

LATE_TRAIN_ALERTS = TableLayout(
    "late_train_alerts",
    build_schema(data=DATE, numero=LONG, alert_at=TIMESTAMP, ritardo=INT),
    time="data",
    key=("data", "numero"),
)
COMPLAINT_BURSTS = TableLayout(
    "complaint_bursts",
    build_schema(
        window_start=TIMESTAMP, window_end=TIMESTAMP, posts=LONG, complaints=LONG
    ),
    time="window_start",
    grain="month",
    key=("window_start",),
)
CONFIRMED_COMPLAINTS = TableLayout(
    "confirmed_complaints",
    build_schema(
        id=STRING,
        numero=LONG,
        data_rilevazione=TIMESTAMP,
        ritardo=INT,
        created_at=TIMESTAMP,
    ),
    time="created_at",
    key=("id", "numero", "data_rilevazione", "ritardo"),
)

_SEEN_POSTS_STATE = TableLayout(
    "_state/complaint_bursts", schemas.POST_FLAGS, time="created_at"
)

# Mentions and late-train observations in one table; ``at`` is event time on the posts' clock.
_COMPLAINT_EVENTS_STATE = TableLayout(
    "_state/confirmed_complaints",
    build_schema(CONFIRMED_COMPLAINTS.schema, at=TIMESTAMP),
    time="at",
)


def alert_late_trains(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert one alert per train and day into `LATE_TRAIN_ALERTS`, in the batch that detects it.

    The output table also serves as state. A late-arriving row with an earlier event time corrects
    the alert, and replaying a batch is a no-op.
    """
    alerts_table = warehouse.table(LATE_TRAIN_ALERTS)

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        alerts_table.recover()
        with cached(get_earliest_alerts(batch_df)) as new_alerts:
            stored_alerts = alerts_table.read(HourSet.of(new_alerts, "data"))
            merged_alerts = get_earliest_alerts(stored_alerts.unionByName(new_alerts))
            alerts_table.upsert(
                find_changed_rows(merged_alerts, stored_alerts, LATE_TRAIN_ALERTS.key)
            )

    candidates = find_alert_candidates(observations)
    return start_stream(
        "late_train_alerts", candidates, process_batch, warehouse, every
    )


def track_complaint_bursts(
    posts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `COMPLAINT_BURSTS`, including open windows, counting each post once."""
    state_table = warehouse.table(_SEEN_POSTS_STATE)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        appended_df = state_table.append(batch_df.distinct(), load_id)
        refresh_complaint_bursts(
            HourSet.of(appended_df, "created_at"), state_table, warehouse
        )

    post_flags = posts.select(schemas.POST_FLAGS.fieldNames())
    return start_stream("complaint_bursts", post_flags, process_batch, warehouse, every)


def refresh_complaint_bursts(
    affected_hours: HourSet, posts: Table, warehouse: Warehouse
) -> None:
    """Recompute the windows overlapping the given hours and drop any that are no longer bursts."""
    # A post's windows start in its hour or the previous one, and extend into the following hour.
    window_start_hours = affected_hours.shifted(-1, 0)
    bursts = find_complaint_bursts(posts.read(window_start_hours.shifted(0, 1)))
    warehouse.table(COMPLAINT_BURSTS).replace_hours(window_start_hours, bursts)


def confirm_complaints(
    posts: DataFrame,
    observations: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append complaints to `CONFIRMED_COMPLAINTS` if the train was late around the post time.

    Either side of the join may arrive first or arbitrarily late. Each batch is joined only with
    stored events for the same trains in the surrounding hours.
    """
    state_table = warehouse.table(_COMPLAINT_EVENTS_STATE)
    target_table = warehouse.table(CONFIRMED_COMPLAINTS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        appended_df = state_table.append(batch_df.distinct(), load_id)
        post_hours = HourSet.of(appended_df, "at").shifted(-1, 0, 1)
        train_numbers = appended_df.select("numero").distinct()
        nearby_events = skew_join_summary(
            state_table.read(post_hours), train_numbers, "numero", "left_semi"
        )
        is_post = F.col("id").isNotNull()
        matches = find_observations_near_mentions(
            nearby_events.filter(is_post), nearby_events.filter(~is_post)
        )
        stored_matches = target_table.read(post_hours)
        target_table.append(
            matches.join(stored_matches, list(CONFIRMED_COMPLAINTS.key), "left_anti"),
            load_id,
        )

    mentions = extract_train_mentions(posts.filter(is_complaint())).select(
        "id", "numero", "created_at", F.col("created_at").alias("at")
    )
    late_trains = observations.filter(F.col("ritardo") >= LATE_MEAN_THRESHOLD).select(
        "numero",
        "data_rilevazione",
        "ritardo",
        shift_hours("data_rilevazione").alias("at"),
    )
    events = mentions.unionByName(late_trains, allowMissingColumns=True)
    return start_stream("confirmed_complaints", events, process_batch, warehouse, every)
