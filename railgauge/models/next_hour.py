"""Forecast a running train's delay in the next hour.

The forecast is the train's last plausible delay plus the median change observed for trains with a
similar delay and trend. Medians minimise the absolute error and are robust to outliers, such as
delays that the feed overstates by a full day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from railgauge.functions.clock import HOUR, hour_bucket
from railgauge.functions.rounding import rounded_mean
from railgauge.operators.timeline import add_lookback_columns
from railgauge.session import materialize

# Delays of this many minutes or more are treated as feed errors.
_MAX_PLAUSIBLE_DELAY = 12 * 60

# Inclusive lower bounds, in minutes, of the delay level and trend buckets.
_LEVEL_EDGES = (-1, 0, 1, 2, 3, 5, 10, 20, 40, _MAX_PLAUSIBLE_DELAY)
_TREND_EDGES = (-2, 0, 1, 3)

# With too few samples, a trend bucket falls back to its level's median, and a level to the
# global median.
_MIN_SAMPLES = 30
_MIN_TREND_SAMPLES = 200


def build_train_hour_states(observations: DataFrame) -> DataFrame:
    """Return each train's end-of-hour state: its mean delay ``rit`` and its ``last_delay``."""
    is_plausible = F.abs(F.col("ritardo").cast("bigint")) < _MAX_PLAUSIBLE_DELAY
    latest = F.max(
        F.struct(is_plausible.alias("is_believable"), "data_rilevazione", "ritardo")
    )
    return (
        observations.filter(F.col("ritardo").isNotNull())
        .groupBy("numero", hour_bucket("data_rilevazione").alias("data_ora"))
        .agg(
            rounded_mean("ritardo").alias("rit"), latest["ritardo"].alias("last_delay")
        )
    )


def build_forecast_samples(observations: DataFrame) -> DataFrame:
    """Return the `build_train_hour_states` rows that have a next-hour delay, as ``next_rit``."""

    def lag_state(window: WindowSpec) -> dict[str, Column]:
        state = F.struct("data_ora", "rit", "last_delay")
        return {"before": F.lag(state).over(window.orderBy("data_ora"))}

    states = add_lookback_columns(
        build_train_hour_states(observations), ["numero"], "data_ora", HOUR, lag_state
    )
    return states.filter(F.col("before.data_ora") == F.col("data_ora") - HOUR).select(
        "numero", "before.*", F.col("rit").alias("next_rit")
    )


@dataclass(frozen=True)
class NextHourModel:
    """Median delay change per level and trend bucket. A null bucket marks a rollup row."""

    changes: DataFrame

    @classmethod
    def fit(cls, samples: DataFrame) -> NextHourModel:
        """Fit on `build_forecast_samples` output, taking exact medians from one-minute bins."""
        change = (F.col("next_rit") - F.col("last_delay")).alias("change")
        medians = (
            _bucketize_states(samples)
            .groupBy("level", "trend", change)
            .count()
            .rollup("level", "trend")
            .agg(
                F.percentile("change", 0.5, F.col("count")).alias("change"),
                F.sum("count").alias("cases"),
            )
        )
        min_samples = F.when(F.col("trend").isNull(), _MIN_SAMPLES).otherwise(
            _MIN_TREND_SAMPLES
        )
        return cls(materialize(medians.filter(F.col("cases") >= min_samples)))

    def score(self, states: DataFrame) -> DataFrame:
        """Add ``predicted_rit`` to the output of `build_train_hour_states`."""
        level = F.col("level")
        trend = F.col("trend")
        change = F.col("change")
        by_trend = self.changes.select(level, trend, change.alias("by_trend"))
        by_level = self.changes.filter(trend.isNull()).select(
            level, change.alias("by_level")
        )
        global_median = self.changes.filter(level.isNull()).select(change).scalar()
        expected_change = F.coalesce("by_trend", "by_level", global_median, F.lit(0.0))
        # Safe to broadcast: the fixed bucket edges limit the model to a few dozen rows.
        return (
            _bucketize_states(states)
            .join(F.broadcast(by_trend), ["level", "trend"], "left")
            .join(F.broadcast(by_level), "level", "left")
            .select(
                *states.columns,
                (F.col("last_delay") + expected_change).alias("predicted_rit"),
            )
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.changes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NextHourModel:
        """Load a saved model."""
        return cls(spark.read.parquet(path))


def _bucketize_states(states: DataFrame) -> DataFrame:
    def bucketize(minutes: Column, edges: Sequence[int]) -> Column:
        return sum((minutes >= edge).cast("int") for edge in edges)

    level = bucketize(F.col("last_delay"), _LEVEL_EDGES)
    trend = bucketize(F.col("last_delay") - F.col("rit"), _TREND_EDGES)
    return states.withColumns({"level": level, "trend": trend})
