"""Two-way fixed effects model of train delays: delay = train effect + day effect.

Given the day effects, a train's least squares effect is its mean residual delay. Substituting this
leaves one equation per day, which the conjugate gradient method solves in a few iterations. Each
iteration is one aggregation over the trains, and only vectors with one value per day are collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.operators.punctuality import train_daily_delay
from railgauge.session import materialize


def fit_train_and_day_effects(
    observations: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Estimate train and day effects in minutes. Day effects average 0 over the train-days.

    The mean residual is 0 for every train, and within ``tolerance`` for every date.
    """
    daily = train_daily_delay(observations.filter(F.col("ritardo").isNotNull()))
    # Each train has one entry per day, so the list size is bounded by the number of days.
    runs = F.collect_list(F.struct(F.unix_date("data").alias("day"), "rit_medio"))
    trains = materialize(
        daily.groupBy("numero").agg(
            runs.alias("runs"), F.avg("rit_medio").alias("mean_delay")
        )
    )
    days = (
        trains.select(F.inline("runs"), "mean_delay")
        .groupBy("day")
        .agg(
            F.count("*").alias("train_days"),
            F.sum(F.col("rit_medio") - F.col("mean_delay")).alias("excess"),
        )
    )
    epoch_days, counts, excess = (
        np.array(sorted(days.collect()), dtype=float).reshape(-1, 3).T
    )

    def get_day_rank(day: Column) -> Column:
        """Index days by rank so that an outlier date does not inflate every vector."""
        return (F.array_position(F.lit(epoch_days.astype(np.int32)), day) - 1).cast(
            "int"
        )

    trains = materialize(
        trains.withColumn("ranks", F.transform("runs.day", get_day_rank)).drop("runs")
    )
    effects = _solve_day_effects(trains, counts, excess, tolerance)
    train_effects = trains.select(
        F.lit("train").alias("kind"),
        F.col("numero").cast("string").alias("label"),
        F.size("ranks").cast("bigint").alias("train_days"),
        (F.col("mean_delay") - _mean_over_runs(effects)).alias("effect"),
    )
    label = F.date_from_unix_date("day").cast("string")
    effect = F.lit(effects)[get_day_rank(F.col("day"))]
    return train_effects.union(days.select(F.lit("day"), label, "train_days", effect))


def _solve_day_effects(
    trains: DataFrame, counts: np.ndarray, excess: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for the day effects, in date order."""

    def predict_excess(effects: np.ndarray) -> np.ndarray:
        """Return each day's total deviation from its trains' means, given these day effects."""
        train_means = trains.select("ranks", _mean_over_runs(effects).alias("mean"))
        runs = train_means.select(F.explode("ranks").alias("rank"), "mean")
        day_totals = runs.groupBy("rank").sum("mean")
        return counts * effects - np.array(
            [total for _, total in sorted(day_totals.collect())]
        )

    effects = _solve_conjugate_gradient(predict_excess, excess, counts, tolerance)
    return effects - effects @ counts / max(counts.sum(), 1)


def _mean_over_runs(day_effects: np.ndarray) -> Column:
    values = F.lit(day_effects)
    total = F.aggregate("ranks", F.lit(0.0), lambda acc, rank: acc + values[rank])
    return total / F.size("ranks")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` until every ``residual / scale`` is within ``tolerance``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / scale
    # Exact arithmetic needs at most one iteration per unknown; the rest allow for rounding error.
    for _ in range(4 * len(rhs) + 1):
        if np.all(np.abs(residual / scale) <= tolerance):
            return solution
        product = matvec(direction)
        rho = residual @ (residual / scale)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual / scale + direction * (residual @ (residual / scale)) / rho
    raise ArithmeticError(f"the day effects did not settle to within {tolerance}")
