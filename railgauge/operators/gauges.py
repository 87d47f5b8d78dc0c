"""Per-gauge metrics: data quality, inactivity, rain spells and peak accumulation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railgauge.functions.clock import (
    HOUR,
    epoch_micros,
    floor_time,
    to_microseconds,
    seconds_between,
)
from railgauge.operators.joins import skew_join_summary
from railgauge.operators.rain import compute_valid_hourly_totals
from railgauge.operators.timeline import add_lookback_columns, assign_session_ids
from railgauge.session import materialize

# A longer gap than this between wet readings starts a new rain spell.
SPELL_GAP = HOUR

# A gauge is inactive if it lags the latest reading across all gauges by more than this.
INACTIVITY_THRESHOLD = 3 * HOUR

_QUALITY_COUNTS = ("num_rows", "repeated_rows", "null_values", "negative_values")


def sensor_quality(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute duplicate counts, invalid value counts and the longest reporting gap per gauge.

    Covers every gauge that is registered or has readings. Gaps are computed within each day and
    then between days, so no task has to sort a gauge's full history.
    """
    timestamps = F.col("times")
    gaps = F.transform(
        timestamps, lambda ts, i: seconds_between(F.get(timestamps, i - 1), ts)
    )
    daily_stats = (
        readings.groupBy("id_sensore", F.to_date("data_ora"))
        .agg(
            F.sort_array(F.collect_set("data_ora")).alias("times"),
            F.count("*").alias("num_rows"),
            F.count_if(F.col("valore").isNull()).alias("null_values"),
            F.count_if(F.col("valore") < 0).alias("negative_values"),
            F.min("data_ora").alias("first_reading"),
            F.max("data_ora").alias("last_reading"),
            F.max("valore").alias("max_valore"),
        )
        .withColumns(
            {
                "repeated_rows": F.col("num_rows") - F.size(timestamps),
                "gap": F.array_max(gaps),
            }
        )
    )
    sensor_window = Window.partitionBy("id_sensore").orderBy("first_reading")
    cross_day_gap = seconds_between(
        F.lag("last_reading").over(sensor_window), "first_reading"
    )
    sensor_stats = (
        daily_stats.withColumn("gap", F.greatest("gap", cross_day_gap))
        .groupBy("id_sensore")
        .agg(
            *[F.sum(name).alias(name) for name in _QUALITY_COUNTS],
            F.min("first_reading").alias("first_reading"),
            F.max("last_reading").alias("last_reading"),
            F.max("max_valore").alias("max_valore"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )
    registry = sensors.select(
        F.col("id").alias("id_sensore"), F.lit(True).alias("registered"), "provincia"
    )
    defaults = {"registered": False, **dict.fromkeys(_QUALITY_COUNTS, 0)}
    return registry.join(sensor_stats, "id_sensore", "full").fillna(defaults)


def compute_peak_rain_accumulation(
    readings: DataFrame, sensors: DataFrame, window_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compute the peak rolling rainfall per gauge and window size, and when it first occurred.

    Only valid readings count. A peak first occurs at a wet reading, or at the earliest reading if
    the gauge stayed dry, so all dry readings but the earliest are dropped before the shuffle.
    """
    wet_at = F.when(F.col("valore") > 0, F.col("data_ora")).alias("wet_at")
    peak_candidates = (
        readings.filter(F.col("valore") >= 0)
        .groupBy("id_sensore", wet_at)
        .agg(F.min("data_ora").alias("data_ora"), F.max("valore").alias("valore"))
    )

    def build_rolling_sums(block_window: WindowSpec) -> dict[str, Column]:
        def cumulative_sum(end_offset: int) -> Column:
            frame = block_window.orderBy("micros").rangeBetween(
                Window.unboundedPreceding, end_offset
            )
            return F.coalesce(F.sum("valore").over(frame), F.lit(0))

        # Subtracting two cumulative sums takes one pass; a sliding frame is recomputed per row.
        return {
            f"mm_{h}": cumulative_sum(0) - cumulative_sum(-to_microseconds(h * HOUR))
            for h in window_hours
        }

    with_micros = _filter_registered_sensors(peak_candidates, sensors).withColumn(
        "micros", epoch_micros("data_ora")
    )
    sums = add_lookback_columns(
        with_micros,
        ["id_sensore"],
        "data_ora",
        max(window_hours) * HOUR,
        build_rolling_sums,
    )
    window_structs = [
        F.struct(F.lit(hours).alias("window_hours"), F.col(f"mm_{hours}").alias("mm"))
        for hours in window_hours
    ]
    first_peak = F.min(F.struct((-F.col("mm")).alias("dryness"), "data_ora"))
    return (
        sums.select("id_sensore", "data_ora", F.inline(F.array(*window_structs)))
        .groupBy("id_sensore", "window_hours")
        .agg(
            F.max("mm").cast("double").alias("peak_mm"),
            first_peak["data_ora"].alias("peak_end"),
        )
    )


def cross_check_gauges(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compare each gauge's hourly rainfall with the exact median of its province's other gauges.

    Leaving one gauge out shifts the median by at most one position. Each province and hour is
    therefore reduced to the totals around its median, which avoids a self-join of the gauges.
    """
    group_keys = ["provincia", "data_ora"]
    total = F.col("total")
    hourly_totals = materialize(
        compute_valid_hourly_totals(readings, sensors.dropna(subset=["provincia"]))
    )
    group_window = Window.partitionBy(*group_keys)
    peer_count = F.col("peers")
    median_indices = {
        "low": F.floor((peer_count - 1) / 2),
        "high": F.floor(peer_count / 2),
    }
    candidate_indices = {
        f"{name}_{offset}": i + offset
        for name, i in median_indices.items()
        for offset in (0, 1)
    }
    median_candidates = (
        hourly_totals.groupBy(*group_keys, total)
        .count()
        .withColumn("peers", F.sum("count").over(group_window) - 1)
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy(total)) - F.col("count")
        )
        .filter(peer_count > 0)
        .groupBy(*group_keys)
        .agg(
            *[
                F.max(F.when(F.col("below") <= i, total)).alias(name)
                for name, i in candidate_indices.items()
            ]
        )
    )
    low, high = (
        F.when(total > F.col(f"{name}_0"), F.col(f"{name}_0")).otherwise(
            F.col(f"{name}_1")
        )
        for name in median_indices
    )
    peer_median = (low + high) * F.lit(Decimal("0.5"))
    own_mm = F.sum(total).cast("double")
    peer_mm = F.sum(peer_median).cast("double")
    return (
        skew_join_summary(hourly_totals, median_candidates, group_keys)
        .groupBy("id_sensore", "provincia")
        .agg(
            F.count("*").alias("compared_hours"),
            own_mm.alias("own_mm"),
            peer_mm.alias("peer_mm"),
            F.try_divide(own_mm, peer_mm).alias("catch_ratio"),
            F.max(total - peer_median).cast("double").alias("max_excess_mm"),
            F.min(F.struct(peer_median - total, "data_ora"))["data_ora"].alias(
                "max_excess_at"
            ),
        )
    )


def filter_wet_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return positive readings of registered gauges, keeping the maximum per gauge and time."""
    return _filter_registered_sensors(
        _deduplicate_readings(readings.filter(F.col("valore") > 0)), sensors
    )


def find_rain_spells(
    wet_readings: DataFrame, max_gap: timedelta = SPELL_GAP
) -> DataFrame:
    """Sessionize the output of `filter_wet_readings` into rain spells per gauge.

    Consecutive readings in a spell are at most ``max_gap`` apart. Duplicates count once.
    """
    partial_spells = (
        _deduplicate_readings(wet_readings)
        .groupBy("id_sensore", floor_time("data_ora", max_gap).alias("slot"))
        .agg(
            F.min("data_ora").alias("spell_start"),
            F.max("data_ora").alias("spell_end"),
            F.count("*").alias("readings"),
            F.sum("valore").alias("total_mm"),
            F.max("valore").alias("peak_mm"),
        )
    )
    return (
        assign_session_ids(
            partial_spells, ["id_sensore"], "spell_start", "spell_end", max_gap
        )
        .groupBy("id_sensore", "session")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("readings").alias("readings"),
            F.sum("total_mm").cast("double").alias("total_mm"),
            F.max("peak_mm").cast("double").alias("peak_mm"),
        )
        .drop("session")
    )


def get_last_reading_times(readings: DataFrame) -> DataFrame:
    """Return each gauge's latest reading time, regardless of value. Supports streaming input."""
    return readings.groupBy("id_sensore").agg(F.max("data_ora").alias("last_reading"))


def find_inactive_sensors(
    last_readings: DataFrame,
    sensors: DataFrame,
    threshold: timedelta = INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Find registered gauges with no readings or over ``threshold`` behind the latest reading."""
    return (
        sensors.select(F.col("id").alias("id_sensore"), "provincia")
        .join(last_readings, "id_sensore", "left")
        .withColumn("mark", last_readings.agg(F.max("last_reading")).scalar())
        .filter(
            F.col("last_reading").isNull()
            | (F.col("last_reading") < F.col("mark") - threshold)
        )
        .withColumn("silent_seconds", seconds_between("last_reading", "mark"))
        .drop("mark")
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("id_sensore", "data_ora").agg(
        F.max("valore").alias("valore")
    )


def _filter_registered_sensors(df: DataFrame, sensors: DataFrame) -> DataFrame:
    return df.join(
        sensors.select("id"), F.col("id_sensore") == F.col("id"), "left_semi"
    )
