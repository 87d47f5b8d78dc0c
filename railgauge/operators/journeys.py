"""Poll-level operators: deduplication, journey sessionization, delay jumps and collection gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.clock import (
    HOUR,
    MINUTE,
    POLL_INTERVAL,
    epoch_micros,
    floor_time,
    seconds_between,
)
from railgauge.operators.timeline import (
    overlapping_blocks,
    time_block,
    assign_session_ids,
)


def compact_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate by train and poll, keeping the minimum origin, maximum delay and row count."""
    return (
        observations.groupBy("numero", "data_rilevazione")
        .agg(
            F.min("id_origine").alias("id_origine"),
            F.max("ritardo").alias("ritardo"),
            F.count("*").alias("copies"),
        )
        .select("numero", "id_origine", "ritardo", "data_rilevazione", "copies")
    )


def compute_train_poll_delay(observations: DataFrame) -> DataFrame:
    """Return the maximum delay per train and poll, or null if all its delays are null."""
    return observations.groupBy("numero", "data_rilevazione").agg(
        F.max("ritardo").alias("ritardo")
    )


def train_runs(observations: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Split each train's observations into journeys at gaps over ``max_gap``, not at midnight."""
    poll_time = F.col("data_rilevazione")
    delay = F.col("ritardo")
    micros = epoch_micros(poll_time)

    def get_delay_at_max(sort_key: Column) -> Column:
        return F.max(
            F.when(delay.isNotNull(), F.struct(sort_key.alias("order"), delay))
        )["ritardo"]

    partial_journeys = observations.groupBy(
        "numero", floor_time(poll_time, max_gap).alias("slot")
    ).agg(
        F.min(poll_time).alias("run_start"),
        F.max(poll_time).alias("run_end"),
        F.size(F.collect_set(poll_time)).alias("polls"),
        get_delay_at_max(-micros).alias("first_delay"),
        get_delay_at_max(micros).alias("last_delay"),
        F.max(delay).alias("max_delay"),
    )
    slot_with_delay = F.when(F.col("max_delay").isNotNull(), F.col("slot"))
    return (
        assign_session_ids(
            partial_journeys, ["numero"], "run_start", "run_end", max_gap
        )
        .groupBy("numero", "session")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("polls").alias("polls"),
            F.min_by("first_delay", slot_with_delay).alias("first_delay"),
            F.max_by("last_delay", slot_with_delay).alias("last_delay"),
            F.max("max_delay").alias("max_delay"),
        )
        .drop("session")
    )


def delay_jumps(
    observations: DataFrame,
    min_jump_minutes: int = 10,
    max_gap: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Find polls where a train's delay increased by at least ``min_jump_minutes``.

    Each poll is compared with the previous one with a known delay, at most ``max_gap`` earlier.
    """
    time_col = "data_rilevazione"
    polls = F.col("polls")

    def is_max_delay_for_poll(poll: Column, index: Column) -> Column:
        return ~poll[time_col].eqNullSafe(F.get(polls, index + 1)[time_col])

    def with_previous(poll: Column, index: Column) -> Column:
        previous = F.get(polls, index - 1)
        poll = poll.withField("previous_at", previous[time_col])
        return poll.withField("previous_delay", previous["ritardo"])

    return (
        observations.filter(F.col("ritardo").isNotNull())
        .withColumn("block", F.explode(overlapping_blocks(time_col, max_gap)))
        .groupBy("numero", "block")
        .agg(F.sort_array(F.collect_set(F.struct(time_col, "ritardo"))).alias("polls"))
        .withColumn("polls", F.filter(polls, is_max_delay_for_poll))
        .select("numero", "block", F.inline(F.transform(polls, with_previous)))
        .filter(F.col("block") == time_block(time_col, max_gap))
        .drop("block")
        .withColumn("jump", F.col("ritardo").cast("bigint") - F.col("previous_delay"))
        .filter(F.col("jump") >= min_jump_minutes)
        .filter(F.col("previous_at") >= F.col("data_rilevazione") - max_gap)
    )


def find_collection_gaps(
    observations: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find runs of poll slots with no observations, with the train counts before and after."""
    slots = observations.groupBy(
        floor_time("data_rilevazione", interval).alias("slot")
    ).agg(F.count_distinct("numero").alias("trains"))
    # Only slots missing an adjacent slot within their day can border a gap, so few rows per day
    # reach the unpartitioned window.
    day_window = Window.partitionBy(F.to_date("slot")).orderBy("slot")
    boundary_slots = slots.withColumns(
        {
            "opens": ~F.lag("slot")
            .over(day_window)
            .eqNullSafe(F.col("slot") - interval),
            "closes": ~F.lead("slot")
            .over(day_window)
            .eqNullSafe(F.col("slot") + interval),
        }
    ).filter(F.col("opens") | F.col("closes"))
    global_window = Window.orderBy("slot")
    candidate_gaps = boundary_slots.select(
        "closes",
        (F.col("slot") + interval).alias("gap_start"),
        F.lead("slot").over(global_window).alias("gap_end"),
        F.col("trains").alias("trains_before"),
        F.lead("trains").over(global_window).alias("trains_after"),
    )
    missed_polls = seconds_between("gap_start", "gap_end") / interval.total_seconds()
    return candidate_gaps.filter(
        F.col("closes") & (F.col("gap_end") > F.col("gap_start"))
    ).select(
        "gap_start",
        "gap_end",
        missed_polls.cast("bigint").alias("missed_polls"),
        "trains_before",
        "trains_after",
    )
