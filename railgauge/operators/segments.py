"""Delay accumulated on the segments between consecutive stations.

Station boards do not include a timetable. A train drops off a station's boards after stopping there,
so the stop order is inferred from when the train was last seen at each station.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.clock import HOUR, floor_time
from railgauge.operators.boards import OPERATOR_CODE
from railgauge.operators.joins import skew_join_summary
from railgauge.operators.timeline import assign_session_ids
from railgauge.session import materialize


def build_journey_stops(sightings: DataFrame, gap: timedelta = HOUR) -> DataFrame:
    """Return the operator's stops, one row per journey and station, with the last known ``delay``.

    A journey is identified by ``session`` and ends when its train is not seen for over ``gap``.
    """
    poll_ts = F.col("poll_ts")
    delay_report = F.when(F.col("ritardo").isNotNull(), F.struct(poll_ts, "ritardo"))
    visits = materialize(
        sightings.filter(F.col("codice_cliente") == OPERATOR_CODE)
        .withColumnRenamed("stazione_rilevamento", "station")
        .dropna(subset=["numero", "station"])
        .groupBy("numero", floor_time(poll_ts, gap).alias("slot"), "station")
        .agg(
            F.min(poll_ts).alias("first"),
            F.max(poll_ts).alias("last"),
            F.max(delay_report).alias("report"),
        )
    )
    time_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    slots = visits.groupBy("numero", "slot").agg(*time_bounds)
    journeys = assign_session_ids(slots, ["numero"], "first", "last", gap).drop(
        "first", "last"
    )
    return (
        skew_join_summary(visits, journeys, ["numero", "slot"])
        .groupBy("numero", "session", "station")
        .agg(*time_bounds, F.max("report")["ritardo"].alias("delay"))
    )


def compute_segment_delays(sightings: DataFrame) -> DataFrame:
    """Aggregate the change in delay between each pair of consecutive stops."""
    journey_window = Window.partitionBy("numero", "session").orderBy(
        "last", "first", "station"
    )
    delay_change = F.col("gain")
    return (
        build_journey_stops(sightings)
        .select(
            F.lag("station").over(journey_window).alias("from_station"),
            F.col("station").alias("to_station"),
            (F.col("delay").cast("bigint") - F.lag("delay").over(journey_window)).alias(
                "gain"
            ),
        )
        .filter(delay_change.isNotNull())
        .groupBy("from_station", "to_station")
        .agg(
            F.count("*").alias("passages"),
            F.count_if(delay_change > 0).alias("losing_passages"),
            F.sum(delay_change).alias("total_gain"),
            F.avg(delay_change).alias("mean_gain"),
            F.max(delay_change).alias("max_gain"),
        )
    )
